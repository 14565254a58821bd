SELECT CAST(count(*) AS BIGINT) AS n_samples
FROM (SELECT DISTINCT input_key, recall_date FROM factor_values)
