SELECT v.sample_id, w.ref_id, w.distance, w.pct_diff
FROM valid_samples v
LEFT JOIN (
  SELECT sample_id, ref_id, distance, pct_diff,
         row_number() OVER (PARTITION BY sample_id ORDER BY pct_diff, ref_id) AS k
  FROM ranked WHERE distance <= 30
) w ON w.sample_id = v.sample_id AND w.k = 1
