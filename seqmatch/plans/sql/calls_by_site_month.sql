SELECT site_code, CAST(date_trunc('month', arrived_at AT TIME ZONE 'UTC') AS DATE) AS month, ref_id,
       count(*) AS n_samples, avg(pct_diff) AS mean_pct_diff
FROM matches GROUP BY ALL
