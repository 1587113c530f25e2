SELECT ref_id, neighbour_id, distance, pct_diff FROM (
  SELECT a.ref_id, b.ref_id AS neighbour_id, d.distance, d.pct_diff,
         row_number() OVER (PARTITION BY a.ref_id ORDER BY d.pct_diff, b.ref_id) AS k
  FROM panel a JOIN panel b ON a.ref_id <> b.ref_id,
  LATERAL (SELECT CAST(levenshtein(a.sequence, b.sequence) AS BIGINT) AS distance,
                  CASE WHEN greatest(a.length, b.length) = 0 THEN CAST(0 AS DOUBLE)
                       ELSE CAST(100 AS DOUBLE) * levenshtein(a.sequence, b.sequence)
                            / greatest(a.length, b.length) END AS pct_diff) d)
WHERE k = 1
