WITH s AS (SELECT DISTINCT customer_name, input_key, recall_date FROM samples),
sizes AS (SELECT customer_name, count(*) AS n FROM s GROUP BY 1),
m AS (SELECT DISTINCT f.input_key, n.outside_name AS feature, f.value, f.recall_date, f.source, f.type
      FROM factor_values f JOIN factor_names n ON f.feature = n.internal_name AND n.version = 'V2'),
hits AS (SELECT DISTINCT input_key, recall_date, feature FROM m WHERE CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END IS NOT NULL),
c AS (SELECT s.customer_name, h.feature, count(*) AS n_with FROM s JOIN hits h
        ON s.input_key = h.input_key AND s.recall_date = h.recall_date GROUP BY ALL)
SELECT c.customer_name, c.feature, CAST(n_with AS BIGINT) AS n_with, CAST(n_with AS DOUBLE) / sizes.n AS coverage
FROM c JOIN sizes ON c.customer_name = sizes.customer_name
