WITH before AS (
  SELECT input_key, recall_date, feature, value, source, type, count(*) AS n FROM (
    SELECT *, max(load_ts) OVER (PARTITION BY input_key, recall_date, feature) AS latest FROM factor_values
    WHERE load_ts < DATE '2018-01-01' AND recall_date >= DATE '2017-01-01' AND recall_date < DATE '2018-01-01')
  WHERE load_ts = latest GROUP BY ALL),
after AS (
  SELECT input_key, recall_date, feature, value, source, type, count(*) AS n FROM (
    SELECT *, max(load_ts) OVER (PARTITION BY input_key, recall_date, feature) AS latest FROM factor_values
    WHERE load_ts < DATE '2018-02-01' AND recall_date >= DATE '2017-02-01' AND recall_date < DATE '2018-02-01')
  WHERE load_ts = latest GROUP BY ALL)
SELECT input_key, recall_date, feature, value, source, type, CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END AS change,
       CAST(abs(sum(n)) AS BIGINT) AS n
FROM (SELECT * FROM after UNION ALL SELECT * REPLACE (-n AS n) FROM before)
GROUP BY 1, 2, 3, 4, 5, 6 HAVING sum(n) <> 0
