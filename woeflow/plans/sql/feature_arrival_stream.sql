SELECT recall_date, type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE load_ts > CAST(recall_date AS TIMESTAMP) + INTERVAL 7 DAY) AS BIGINT) AS n_late,
       CAST(count(DISTINCT input_key) AS BIGINT) AS n_keys, max(load_ts) AS last_load_ts
FROM factor_values GROUP BY recall_date, type
