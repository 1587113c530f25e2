-- At the default unit costs the weighted cost is the edit distance.
SELECT sample_id, ref_id, distance AS cost, max_len, pct_diff AS weighted_pct FROM ranked
