SELECT file_path, count(*) AS n_deliveries, count(DISTINCT content) AS n_versions,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM sample_files GROUP BY file_path HAVING count(*) > 1
