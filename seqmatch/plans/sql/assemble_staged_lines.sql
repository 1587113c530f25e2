SELECT seq_id,
       coalesce(string_agg(regexp_replace(sequence, '\s+', '', 'g'), '' ORDER BY line_no)
                FILTER (WHERE sequence IS NOT NULL), '') AS sequence,
       count(*) AS n_lines,
       CAST(greatest(max(line_no), 0)
            - count(*) FILTER (WHERE sequence IS NOT NULL AND line_no >= 1) AS BIGINT) AS n_missing
FROM (SELECT DISTINCT seq_id, line_no, sequence FROM staged_lines)
GROUP BY seq_id
