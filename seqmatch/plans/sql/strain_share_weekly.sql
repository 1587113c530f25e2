SELECT CAST(date_trunc('week', mc.collected_on) AS DATE) AS week_start, count(*) AS n_samples,
       count(*) FILTER (WHERE c.label = 'late') AS n_late,
       count(*) FILTER (WHERE c.label = 'late') / CAST(count(*) AS DOUBLE) AS late_share
FROM calls c JOIN meta_current mc ON mc.sample_id = regexp_replace(c.sample_id, '#[0-9]+$', '')
WHERE mc.collected_on IS NOT NULL AND mc.collected_on <= CAST(c.arrived_at AT TIME ZONE 'UTC' AS DATE)
GROUP BY ALL
