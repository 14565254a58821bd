SELECT input_key, customer_name, imei, recall_date, label
FROM samples
WHERE input_key NOT IN (
  SELECT input_key FROM samples
  WHERE imei IS NULL OR length(imei) < 10 OR length(imei) > 16)
