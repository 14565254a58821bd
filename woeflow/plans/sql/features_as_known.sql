WITH mapping AS (SELECT DISTINCT internal_name, outside_name FROM factor_names WHERE version = 'V2'),
asked AS (SELECT DISTINCT input_key, recall_date FROM samples),
known AS (
  SELECT a.input_key, a.recall_date, m.outside_name AS feature, f.value, f.recall_date AS value_date, f.load_ts AS loaded_at,
         row_number() OVER (PARTITION BY a.input_key, a.recall_date, m.outside_name
                            ORDER BY f.recall_date DESC, f.load_ts, f.value NULLS LAST) AS r
  FROM asked a JOIN factor_values f ON f.input_key = a.input_key AND f.recall_date <= a.recall_date
    AND f.load_ts < a.recall_date + INTERVAL 3 DAY
  JOIN mapping m ON m.internal_name = f.feature)
SELECT input_key, recall_date, feature,
       CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(value, ' ') AS DOUBLE) END AS value, value_date, loaded_at
FROM known WHERE r = 1
