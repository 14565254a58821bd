WITH periods AS (
  SELECT *, lead(edited_at) OVER (PARTITION BY var_name ORDER BY edited_at, edit_id) AS until FROM bin_edits),
num AS (
  SELECT edit_id, list_sort(list_distinct(coalesce(cutoffs, []))) AS edges FROM periods WHERE var_type = 'NUM'),
cat AS (
  SELECT edit_id, g.category AS category, min(g.cluster) AS cluster
  FROM (SELECT edit_id, unnest(groups) AS g FROM periods WHERE var_type = 'CAT') GROUP BY 1, 2),
apps AS (SELECT DISTINCT * FROM applications),
num_values AS (
  SELECT * FROM (SELECT app_id, app_ts, CAST(amount AS DOUBLE) AS amount, CAST(term_months AS DOUBLE) AS term_months, CAST(income AS DOUBLE) AS income, CAST(age AS DOUBLE) AS age, CAST(balance AS DOUBLE) AS balance, CAST(max_cpd AS DOUBLE) AS max_cpd, CAST(nocall_day AS DOUBLE) AS nocall_day, CAST(ontime_pay AS DOUBLE) AS ontime_pay, CAST(app_count AS DOUBLE) AS app_count, CAST(app_count_30d AS DOUBLE) AS app_count_30d, CAST(inquiries_3m AS DOUBLE) AS inquiries_3m, CAST(util_ratio AS DOUBLE) AS util_ratio, CAST(debt_income_pct AS DOUBLE) AS debt_income_pct FROM apps)
  UNPIVOT INCLUDE NULLS (x FOR var_name IN (amount, term_months, income, age, balance, max_cpd, nocall_day, ontime_pay, app_count, app_count_30d, inquiries_3m, util_ratio, debt_income_pct))),
cat_values AS (
  SELECT * FROM (SELECT app_id, app_ts, product, channel, branch_code, province, cus_sex, cus_education, other_person_type, marriage, housing, occupation FROM apps)
  UNPIVOT INCLUDE NULLS (x FOR var_name IN (product, channel, branch_code, province, cus_sex, cus_education, other_person_type, marriage, housing, occupation)))
SELECT v.app_id, v.var_name, p.edit_id,
       CAST(CASE WHEN v.x IS NULL THEN 0 ELSE 1 + len(list_filter(n.edges, lambda e: e < v.x)) END AS INTEGER) AS clus_num,
       p.until IS NOT NULL AS superseded
FROM num_values v JOIN periods p ON p.var_name = v.var_name AND p.var_type = 'NUM' AND p.decision = 1
  AND v.app_ts >= p.edited_at AND (p.until IS NULL OR v.app_ts < p.until)
JOIN num n ON n.edit_id = p.edit_id
UNION ALL
SELECT v.app_id, v.var_name, p.edit_id, CAST(CASE WHEN v.x IS NULL THEN 0 ELSE c.cluster END AS INTEGER), p.until IS NOT NULL
FROM cat_values v JOIN periods p ON p.var_name = v.var_name AND p.var_type = 'CAT' AND p.decision = 1
  AND v.app_ts >= p.edited_at AND (p.until IS NULL OR v.app_ts < p.until)
LEFT JOIN cat c ON c.edit_id = p.edit_id AND c.category = v.x
