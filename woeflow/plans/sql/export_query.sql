SELECT customer_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (input_key, recall_date)) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_bad,
       CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) AS n_unlabelled
FROM samples GROUP BY customer_name
