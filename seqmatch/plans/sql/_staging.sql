-- Current files, their records, staged samples, the panel and all pair scores.
WITH cur AS (
  SELECT file_path, arrived_at, content, site_code, run_id
  FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC) AS rn FROM sample_files)
  WHERE rn = 1
),
cur_parts AS (
  SELECT file_path, arrived_at, site_code, run_id, content,
         string_split(chr(10) || regexp_replace(replace(content, chr(13) || chr(10), chr(10)), chr(13) || '$', ''),
                      chr(10) || '>') AS l
  FROM cur
),
cur_part_rows AS (
  SELECT file_path, arrived_at, site_code, run_id, unnest(l) AS part, unnest(generate_series(1, len(l))) AS idx
  FROM cur_parts
),
cur_recs AS (
  SELECT * FROM (
    SELECT file_path, arrived_at, site_code, run_id, idx,
           CASE WHEN idx = 1 THEN NULL ELSE split_part(part, chr(10), 1) END AS header,
           regexp_replace(CASE WHEN idx = 1 THEN part
                               WHEN position(chr(10) IN part) > 0 THEN substr(part, position(chr(10) IN part) + 1)
                               ELSE '' END, '\s+', '', 'g') AS seq
    FROM cur_part_rows)
  WHERE idx > 1 OR length(seq) > 0
),
cur_numbered AS (
  SELECT *,
         row_number() OVER (PARTITION BY file_path ORDER BY idx) AS rec_no,
         count(*) OVER (PARTITION BY file_path) AS n_rec,
         regexp_replace(regexp_extract(file_path, '[^/]*$'), '^(.+)\.[^.]*$', '\1') AS stem
  FROM cur_recs
),
staged_all AS (
  SELECT CASE WHEN n_rec = 1 THEN stem ELSE stem || '#' || CAST(rec_no AS VARCHAR) END AS seq_id,
         header, upper(seq) AS sequence, file_path AS source_path, arrived_at, site_code, run_id
  FROM cur_numbered
),
staged_ext AS (
  SELECT seq_id, header, sequence, source_path, arrived_at, site_code, run_id,
         CAST(length(sequence) AS BIGINT) AS length,
         CAST(length(regexp_replace(sequence, '[ACGT]', '', 'g')) AS BIGINT) AS n_ambiguous,
         length(sequence) > 0 AND regexp_full_match(sequence, '[ACGTUNRYKMSWBDHV]+') AS valid
  FROM (SELECT *, row_number() OVER (PARTITION BY seq_id ORDER BY arrived_at DESC, source_path DESC) AS rn
        FROM staged_all)
  WHERE rn = 1
),
valid_samples AS (
  SELECT seq_id AS sample_id, sequence, arrived_at, site_code, run_id FROM staged_ext WHERE valid
),
panel AS (
  SELECT p.ref_id, p.sequence, CAST(length(p.sequence) AS BIGINT) AS length,
         m.label, m.collected_on, m.added_on, m.accession
  FROM (
    SELECT regexp_replace(regexp_extract(file_path, '[^/]*$'), '^(.+)\.[^.]*$', '\1') AS ref_id,
           upper(regexp_replace(
             CASE WHEN starts_with(content, '>') THEN
                    CASE WHEN position(chr(10) IN content) > 0 THEN substr(content, position(chr(10) IN content) + 1)
                         ELSE '' END
                  ELSE content END, '\s+', '', 'g')) AS sequence
    FROM ref_files) p
  LEFT JOIN ref_meta m ON m.ref_id = p.ref_id
),
pair_rows AS (
  SELECT v.sample_id, p.ref_id,
         CAST(levenshtein(v.sequence, p.sequence) AS BIGINT) AS distance,
         CAST(greatest(length(v.sequence), length(p.sequence)) AS BIGINT) AS max_len
  FROM valid_samples v CROSS JOIN panel p
),
ranked AS (
  SELECT *, CAST(100 AS DOUBLE) - pct_diff AS pct_sim,
         row_number() OVER (PARTITION BY sample_id ORDER BY pct_diff, ref_id) AS rk,
         row_number() OVER (PARTITION BY ref_id ORDER BY pct_diff, sample_id) AS rk_ref
  FROM (SELECT *, CASE WHEN max_len = 0 THEN CAST(0 AS DOUBLE)
                       ELSE CAST(100 AS DOUBLE) * distance / max_len END AS pct_diff
        FROM pair_rows)
),
matches AS (
  SELECT r.sample_id, r.ref_id, r.distance, r.max_len, r.pct_diff, r.pct_sim,
         v.arrived_at, v.site_code, v.run_id
  FROM ranked r JOIN valid_samples v USING (sample_id)
  WHERE r.rk = 1
),
calls AS (
  SELECT b.sample_id, b.ref_id, b.distance, b.pct_diff, pm.label, pm.collected_on AS ref_collected_on,
         r.ref_id AS runner_up_id, r.pct_diff - b.pct_diff AS margin,
         coalesce(r.pct_diff - b.pct_diff = 0, false) AS is_tie,
         b.arrived_at, b.site_code, b.run_id
  FROM matches b
  LEFT JOIN ranked r ON r.sample_id = b.sample_id AND r.rk = 2
  LEFT JOIN panel pm ON pm.ref_id = b.ref_id
),
meta_current AS (
  SELECT sample_id, site_code, collected_on, location, specimen, submitted_at,
         CASE WHEN length(regexp_replace(location, '^\s+|\s+$', '', 'g')) = 0 THEN NULL
              ELSE nfc_normalize(lower(regexp_replace(nfc_normalize(location), '^\s+|\s+$', '', 'g')))
         END AS location_key
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY submitted_at DESC) AS rn FROM sample_meta)
  WHERE rn = 1
)
