SELECT c.sample_id, c.ref_id, c.runner_up_id, c.pct_diff, c.margin, c.is_tie,
       c.label IS DISTINCT FROM r.label AS labels_differ
FROM calls c LEFT JOIN panel r ON r.ref_id = c.runner_up_id
WHERE c.margin IS NOT NULL AND c.margin <= 0.5
