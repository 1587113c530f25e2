, counted AS (
  SELECT m.site_code, CAST(date_trunc('week', mc.collected_on) AS DATE) AS week_start, m.ref_id
  FROM matches m JOIN meta_current mc ON mc.sample_id = regexp_replace(m.sample_id, '#[0-9]+$', '')
  WHERE mc.collected_on <= CAST(m.arrived_at AT TIME ZONE 'UTC' AS DATE)
),
site_weeks AS (SELECT site_code, week_start, count(*) AS total FROM counted GROUP BY ALL),
site_refs AS (SELECT DISTINCT site_code, ref_id FROM counted)
SELECT w.site_code, w.week_start, r.ref_id, count(c.ref_id) AS n_samples,
       count(c.ref_id) / CAST(any_value(w.total) AS DOUBLE) AS share
FROM site_weeks w JOIN site_refs r USING (site_code)
LEFT JOIN counted c ON c.site_code = w.site_code AND c.week_start = w.week_start AND c.ref_id = r.ref_id
GROUP BY w.site_code, w.week_start, r.ref_id
