SELECT input_key, feature, value, recall_date, source, type, load_ts,
       strftime(recall_date, '%Y%m') AS recall_month
FROM factor_values
