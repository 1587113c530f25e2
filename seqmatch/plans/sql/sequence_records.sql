SELECT CASE WHEN n_rec = 1 THEN stem ELSE stem || '#' || CAST(rec_no AS VARCHAR) END AS seq_id,
       header, seq AS sequence, file_path AS source_path
FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY idx) AS rec_no,
         count(*) OVER (PARTITION BY rid) AS n_rec,
         regexp_replace(regexp_extract(file_path, '[^/]*$'), '^(.+)\.[^.]*$', '\1') AS stem
  FROM (
    SELECT rid, file_path, idx,
           CASE WHEN idx = 1 THEN NULL ELSE split_part(part, chr(10), 1) END AS header,
           regexp_replace(CASE WHEN idx = 1 THEN part
                               WHEN position(chr(10) IN part) > 0 THEN substr(part, position(chr(10) IN part) + 1)
                               ELSE '' END, '\s+', '', 'g') AS seq
    FROM (
      SELECT rid, file_path, unnest(l) AS part, unnest(generate_series(1, len(l))) AS idx
      FROM (
        SELECT row_number() OVER () AS rid, file_path,
               string_split(chr(10) || regexp_replace(replace(content, chr(13) || chr(10), chr(10)),
                                                      chr(13) || '$', ''), chr(10) || '>') AS l
        FROM sample_files)))
  WHERE idx > 1 OR length(seq) > 0)
