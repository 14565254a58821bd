SELECT DISTINCT f.input_key, n.outside_name AS feature, f.value, f.recall_date, f.source, f.type
FROM factor_values f
JOIN factor_names n ON f.feature = n.internal_name AND n.version = 'V2'
WHERE (f.input_key, f.recall_date) IN (
  SELECT (input_key, recall_date) FROM samples WHERE customer_name = 'lark_credit')
