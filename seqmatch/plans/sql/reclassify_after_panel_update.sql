SELECT n.sample_id, o.ref_id AS old_ref_id, n.ref_id AS new_ref_id, o.pct_diff AS old_pct_diff,
       n.pct_diff AS new_pct_diff
FROM matches n
LEFT JOIN (
  SELECT r.sample_id, r.ref_id, r.pct_diff,
         row_number() OVER (PARTITION BY r.sample_id ORDER BY r.pct_diff, r.ref_id) AS k
  FROM ranked r JOIN panel p ON p.ref_id = r.ref_id
  WHERE p.added_on IS NULL OR p.added_on < DATE '2024-03-01') o
  ON o.sample_id = n.sample_id AND o.k = 1
WHERE o.ref_id IS DISTINCT FROM n.ref_id
