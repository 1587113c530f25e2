SELECT sample_id, side FROM (
  SELECT DISTINCT regexp_replace(regexp_extract(file_path, '[^/]*$'), '^(.+)\.[^.]*$', '\1') AS sample_id,
         'no_metadata' AS side
  FROM cur WHERE content <> ''
  EXCEPT
  SELECT sample_id, 'no_metadata' FROM sample_meta)
UNION ALL
SELECT sample_id, 'no_file' FROM (
  SELECT DISTINCT sample_id FROM sample_meta
  EXCEPT
  SELECT regexp_replace(regexp_extract(file_path, '[^/]*$'), '^(.+)\.[^.]*$', '\1') FROM cur WHERE content <> '')
