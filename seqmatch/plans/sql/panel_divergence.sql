SELECT ref_a, ref_b, distance, max_len,
       CASE WHEN max_len = 0 THEN CAST(0 AS DOUBLE) ELSE CAST(100 AS DOUBLE) * distance / max_len END AS pct_diff,
       CAST(100 AS DOUBLE) - CASE WHEN max_len = 0 THEN CAST(0 AS DOUBLE)
                                  ELSE CAST(100 AS DOUBLE) * distance / max_len END AS pct_sim
FROM (SELECT a.ref_id AS ref_a, b.ref_id AS ref_b,
             CAST(levenshtein(a.sequence, b.sequence) AS BIGINT) AS distance,
             CAST(greatest(a.length, b.length) AS BIGINT) AS max_len
      FROM panel a JOIN panel b ON a.ref_id < b.ref_id)
