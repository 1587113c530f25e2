SELECT mc.location_key, m.ref_id, count(*) AS n_samples, min(m.pct_diff) AS min_pct_diff,
       max(m.pct_diff) AS max_pct_diff, CAST(sum(m.distance) AS BIGINT) AS total_distance
FROM matches m LEFT JOIN meta_current mc ON mc.sample_id = regexp_replace(m.sample_id, '#[0-9]+$', '')
GROUP BY ALL
