WITH apps AS (SELECT DISTINCT app_id, app_ts, branch_code, sales_id, cust_id, amount FROM applications)
SELECT a.app_id, count(*) FILTER (b.branch_code = a.branch_code) AS branch_apps_30d,
       coalesce(sum(b.amount) FILTER (b.branch_code = a.branch_code), 0) AS branch_amount_30d,
       CASE WHEN a.sales_id IS NOT NULL THEN count(*) FILTER (b.sales_id = a.sales_id) END AS sales_apps_30d,
       count(*) FILTER (b.cust_id = a.cust_id) AS customer_apps_30d
FROM apps a LEFT JOIN apps b ON b.app_ts >= a.app_ts - INTERVAL 720 HOUR AND b.app_ts < a.app_ts
GROUP BY a.app_id, a.sales_id
