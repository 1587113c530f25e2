SELECT min(sample_id) AS rep_sample_id, count(*) AS n_samples, CAST(length(sequence) AS BIGINT) AS length
FROM valid_samples GROUP BY sequence
