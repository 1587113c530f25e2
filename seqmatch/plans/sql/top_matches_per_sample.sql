SELECT sample_id, CAST(rk AS INTEGER) AS rank, ref_id, distance, pct_diff FROM ranked WHERE rk <= 3
