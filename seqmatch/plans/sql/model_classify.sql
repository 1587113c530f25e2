SELECT sample_id, ref_id, distance, max_len, pct_diff, pct_sim FROM matches
