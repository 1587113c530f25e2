SELECT seq_id, ref_id, distance, max_len, pct_diff, n_missing FROM (
  SELECT a.seq_id, p.ref_id, a.n_missing,
         CAST(levenshtein(a.sequence, p.sequence) AS BIGINT) AS distance,
         CAST(greatest(length(a.sequence), length(p.sequence)) AS BIGINT) AS max_len,
         CASE WHEN greatest(length(a.sequence), length(p.sequence)) = 0 THEN CAST(0 AS DOUBLE)
              ELSE CAST(100 AS DOUBLE) * levenshtein(a.sequence, p.sequence)
                   / greatest(length(a.sequence), length(p.sequence)) END AS pct_diff,
         row_number() OVER (PARTITION BY a.seq_id
                            ORDER BY CAST(100 AS DOUBLE) * levenshtein(a.sequence, p.sequence)
                                     / greatest(length(a.sequence), length(p.sequence)), p.ref_id) AS k
  FROM (
    SELECT seq_id, upper(coalesce(string_agg(regexp_replace(sequence, '\s+', '', 'g'), '' ORDER BY line_no)
                                  FILTER (WHERE sequence IS NOT NULL), '')) AS sequence,
           CAST(greatest(max(line_no), 0)
                - count(*) FILTER (WHERE sequence IS NOT NULL AND line_no >= 1) AS BIGINT) AS n_missing
    FROM (SELECT DISTINCT seq_id, line_no, sequence FROM staged_lines)
    GROUP BY seq_id) a
  CROSS JOIN panel p
  WHERE length(a.sequence) > 0 AND regexp_full_match(a.sequence, '[ACGTUNRYKMSWBDHV]+'))
WHERE k = 1
