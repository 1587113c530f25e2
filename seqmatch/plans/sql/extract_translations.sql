SELECT seq_id, CAST(i - 1 AS INTEGER) AS translation_no, regexp_replace(l[i], '\s+', '', 'g') AS translation
FROM (SELECT regexp_replace(regexp_extract(file_path, '[^/]*$'), '^(.+)\.[^.]*$', '\1') AS seq_id,
             regexp_extract_all(content, '/translation="([^"]*)"', 1) AS l
      FROM record_files) f,
     LATERAL generate_series(1, len(l)) AS t(i)
