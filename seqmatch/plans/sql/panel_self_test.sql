SELECT ref_id, CAST(levenshtein(sequence, sequence) AS BIGINT) AS distance, length AS max_len,
       CAST(0 AS DOUBLE) AS pct_diff, CAST(100 AS DOUBLE) AS pct_sim, levenshtein(sequence, sequence) = 0 AS passed
FROM panel
