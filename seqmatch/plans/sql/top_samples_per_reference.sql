SELECT ref_id, CAST(rk_ref AS INTEGER) AS rank, sample_id, distance, pct_diff FROM ranked WHERE rk_ref <= 10
