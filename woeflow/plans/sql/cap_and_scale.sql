WITH caps AS (SELECT avg(amount) + 4 * stddev_samp(amount) AS c_amount, avg(income) + 4 * stddev_samp(income) AS c_income, avg(age) + 4 * stddev_samp(age) AS c_age, avg(balance) + 4 * stddev_samp(balance) AS c_balance, avg(max_cpd) + 4 * stddev_samp(max_cpd) AS c_max_cpd, avg(nocall_day) + 4 * stddev_samp(nocall_day) AS c_nocall_day, avg(ontime_pay) + 4 * stddev_samp(ontime_pay) AS c_ontime_pay, avg(app_count) + 4 * stddev_samp(app_count) AS c_app_count, avg(inquiries_3m) + 4 * stddev_samp(inquiries_3m) AS c_inquiries_3m FROM applications)
SELECT app_id,
       CASE WHEN c_amount <> 0 THEN (CASE WHEN amount > c_amount THEN c_amount ELSE amount END) / c_amount END AS amount,
       CASE WHEN c_income <> 0 THEN (CASE WHEN income > c_income THEN c_income ELSE income END) / c_income END AS income,
       CASE WHEN c_age <> 0 THEN (CASE WHEN age > c_age THEN c_age ELSE age END) / c_age END AS age,
       CASE WHEN c_balance <> 0 THEN (CASE WHEN balance > c_balance THEN c_balance ELSE balance END) / c_balance END AS balance,
       CASE WHEN c_max_cpd <> 0 THEN (CASE WHEN max_cpd > c_max_cpd THEN c_max_cpd ELSE max_cpd END) / c_max_cpd END AS max_cpd,
       CASE WHEN c_nocall_day <> 0 THEN (CASE WHEN nocall_day > c_nocall_day THEN c_nocall_day ELSE nocall_day END) / c_nocall_day END AS nocall_day,
       CASE WHEN c_ontime_pay <> 0 THEN (CASE WHEN ontime_pay > c_ontime_pay THEN c_ontime_pay ELSE ontime_pay END) / c_ontime_pay END AS ontime_pay,
       CASE WHEN c_app_count <> 0 THEN (CASE WHEN app_count > c_app_count THEN c_app_count ELSE app_count END) / c_app_count END AS app_count,
       CASE WHEN c_inquiries_3m <> 0 THEN (CASE WHEN inquiries_3m > c_inquiries_3m THEN c_inquiries_3m ELSE inquiries_3m END) / c_inquiries_3m END AS inquiries_3m,
       util_ratio, debt_income_pct, target
FROM applications, caps
