SELECT file_path, CAST(max(n_rec) AS BIGINT) AS n_records,
       list(stem || '#' || CAST(rec_no AS VARCHAR) ORDER BY rec_no) AS seq_ids
FROM cur_numbered WHERE n_rec >= 2 GROUP BY file_path
