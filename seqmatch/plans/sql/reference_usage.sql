SELECT p.ref_id, p.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n_assigned,
       CASE WHEN t.total = 0 THEN CAST(0 AS DOUBLE) ELSE coalesce(c.n, 0) / t.total END AS share
FROM panel p
LEFT JOIN (SELECT ref_id, count(*) AS n FROM matches GROUP BY ref_id) c ON c.ref_id = p.ref_id
CROSS JOIN (SELECT CAST(count(*) AS DOUBLE) AS total FROM matches) t
