SELECT CASE WHEN GROUPING(product) + GROUPING(channel) + GROUPING(province) = 3 THEN 'all' ELSE
         concat_ws('+', CASE WHEN GROUPING(product) = 0 THEN 'product' END, CASE WHEN GROUPING(channel) = 0 THEN 'channel' END,
                   CASE WHEN GROUPING(province) = 0 THEN 'province' END) END AS level,
       product, channel, province, count(*) AS n_apps, count(DISTINCT cust_id) AS n_customers, sum(amount) AS amount,
       count(target) AS n_labelled, avg(target) AS bad_rate
FROM (SELECT DISTINCT * FROM applications) GROUP BY CUBE (product, channel, province)
