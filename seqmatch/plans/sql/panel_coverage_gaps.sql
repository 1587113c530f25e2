SELECT site_code, CAST(date_trunc('month', arrived_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_samples, median(pct_diff) AS median_pct_diff
FROM matches GROUP BY ALL HAVING median(pct_diff) > 1.0
