, halves AS (
  SELECT v.sample_id, p.ref_id, h.half,
         CASE WHEN h.half = 1 THEN left(v.sequence, length(v.sequence) // 2)
              ELSE substr(v.sequence, length(v.sequence) // 2 + 1) END AS a,
         CASE WHEN h.half = 1 THEN left(p.sequence, length(p.sequence) // 2)
              ELSE substr(p.sequence, length(p.sequence) // 2 + 1) END AS b
  FROM valid_samples v CROSS JOIN panel p CROSS JOIN (VALUES (1), (2)) h(half)
),
half_scores AS (
  SELECT sample_id, ref_id, half, CASE WHEN greatest(length(a), length(b)) = 0 THEN CAST(0 AS DOUBLE)
         ELSE CAST(100 AS DOUBLE) * levenshtein(a, b) / greatest(length(a), length(b)) END AS pct
  FROM halves
),
half_ranks AS (
  SELECT *, rank() OVER (PARTITION BY sample_id, half ORDER BY pct) AS place,
         row_number() OVER (PARTITION BY sample_id, half ORDER BY pct, ref_id) AS rk
  FROM half_scores
)
SELECT f.sample_id, f.ref_id AS first_ref_id, f.pct AS first_pct_diff,
       s.ref_id AS second_ref_id, s.pct AS second_pct_diff
FROM half_ranks f JOIN half_ranks s ON s.sample_id = f.sample_id AND s.half = 2 AND s.rk = 1
WHERE f.half = 1 AND f.rk = 1 AND f.sample_id NOT IN (
  SELECT sample_id FROM half_ranks WHERE place = 1 GROUP BY sample_id, ref_id HAVING count(*) = 2)
