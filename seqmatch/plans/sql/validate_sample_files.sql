SELECT file_path, CAST(NULL AS VARCHAR) AS seq_id, arrived_at, 'empty_file' AS reason FROM cur WHERE content = ''
UNION ALL
SELECT source_path AS file_path, seq_id, arrived_at,
       CASE WHEN length = 0 THEN 'empty_sequence' ELSE 'bad_characters' END AS reason
FROM staged_ext WHERE NOT valid
