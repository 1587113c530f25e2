SELECT sample_id, ref_id, pct_diff, site_code, arrived_at FROM matches WHERE pct_diff > 5.0
