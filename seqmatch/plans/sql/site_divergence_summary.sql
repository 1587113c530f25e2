SELECT site_code, count(*) AS n_samples, avg(pct_diff) AS mean_pct_diff,
       count(*) FILTER (WHERE pct_diff > 5.0) AS n_novel
FROM matches GROUP BY site_code
