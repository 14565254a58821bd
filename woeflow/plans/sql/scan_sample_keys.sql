SELECT input_key, customer_name, imei, recall_date, label
FROM samples WHERE customer_name = 'lark_credit'
