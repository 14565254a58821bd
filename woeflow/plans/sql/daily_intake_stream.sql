-- n_published and n_late depend on the order of arrival; from a single file no row is late.
SELECT CAST(app_ts AS DATE) AS day, channel, count(*) AS n_published, CAST(0 AS BIGINT) AS n_late, count(*) AS n_rows,
       sum(amount) AS amount
FROM applications GROUP BY 1, 2
