SELECT c.sample_id, mc.collected_on, c.arrived_at,
       CAST(CAST(c.arrived_at AT TIME ZONE 'UTC' AS DATE) - mc.collected_on AS INTEGER) AS days_late,
       c.ref_id, c.label
FROM calls c JOIN meta_current mc ON mc.sample_id = regexp_replace(c.sample_id, '#[0-9]+$', '')
WHERE mc.collected_on IS NOT NULL
  AND CAST(c.arrived_at AT TIME ZONE 'UTC' AS DATE) - mc.collected_on > 30
