SELECT input_key, recall_date, CAST(recall_date + INTERVAL 1 MONTH AS DATE) AS shifted FROM samples
