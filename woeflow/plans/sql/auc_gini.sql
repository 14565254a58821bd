WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY var_name ORDER BY edited_at DESC, edit_id DESC) AS r
    FROM bin_edits)
  WHERE r = 1 AND decision = 1),
num AS (SELECT var_name, edit_id, list_sort(list_distinct(coalesce(cutoffs, []))) AS e
        FROM last WHERE var_type = 'NUM'),
numbins AS (
  SELECT var_name, edit_id, CAST(i + 1 AS INTEGER) AS clus_num,
         CASE WHEN i = 0 THEN CAST('-inf' AS DOUBLE) ELSE e[i] END AS lb,
         CASE WHEN i = len(e) THEN CAST('inf' AS DOUBLE) ELSE e[i + 1] END AS ub
  FROM (SELECT var_name, edit_id, e, unnest(range(0, len(e) + 1)) AS i FROM num)),
catmap AS (
  SELECT var_name, edit_id, g.category AS category, CAST(g.cluster AS INTEGER) AS cluster
  FROM (SELECT var_name, edit_id, unnest(groups) AS g FROM last WHERE var_type = 'CAT')),
tr AS (SELECT * FROM applications WHERE sample_set = 'train' AND target IS NOT NULL),
nl AS (
  SELECT 'amount' AS var_name, amount AS x, target FROM tr UNION ALL
  SELECT 'term_months', term_months, target FROM tr UNION ALL
  SELECT 'income', income, target FROM tr UNION ALL
  SELECT 'age', age, target FROM tr UNION ALL
  SELECT 'balance', balance, target FROM tr UNION ALL
  SELECT 'max_cpd', max_cpd, target FROM tr UNION ALL
  SELECT 'nocall_day', nocall_day, target FROM tr UNION ALL
  SELECT 'ontime_pay', ontime_pay, target FROM tr UNION ALL
  SELECT 'app_count', app_count, target FROM tr UNION ALL
  SELECT 'app_count_30d', app_count_30d, target FROM tr UNION ALL
  SELECT 'inquiries_3m', inquiries_3m, target FROM tr UNION ALL
  SELECT 'util_ratio', util_ratio, target FROM tr UNION ALL
  SELECT 'debt_income_pct', debt_income_pct, target FROM tr),
cl AS (
  SELECT 'product' AS var_name, product AS x, target FROM tr UNION ALL
  SELECT 'channel', channel, target FROM tr UNION ALL
  SELECT 'branch_code', branch_code, target FROM tr UNION ALL
  SELECT 'province', province, target FROM tr UNION ALL
  SELECT 'cus_sex', cus_sex, target FROM tr UNION ALL
  SELECT 'cus_education', cus_education, target FROM tr UNION ALL
  SELECT 'other_person_type', other_person_type, target FROM tr UNION ALL
  SELECT 'marriage', marriage, target FROM tr UNION ALL
  SELECT 'housing', housing, target FROM tr UNION ALL
  SELECT 'occupation', occupation, target FROM tr),
numrows AS (
  SELECT l.var_name, CASE WHEN l.x IS NULL THEN 0 ELSE b.clus_num END AS clus_num, l.target
  FROM nl l JOIN num n ON l.var_name = n.var_name
  LEFT JOIN numbins b ON b.var_name = l.var_name AND l.x > b.lb AND l.x <= b.ub),
catvars AS (SELECT DISTINCT var_name, edit_id FROM catmap),
catrows AS (
  SELECT l.var_name, CASE WHEN l.x IS NULL THEN 0 ELSE m.cluster END AS clus_num, l.target
  FROM cl l JOIN catvars v ON l.var_name = v.var_name
  LEFT JOIN catmap m ON m.var_name = l.var_name AND m.category = l.x),
counts AS (
  SELECT var_name, CAST(clus_num AS INTEGER) AS clus_num, count(*) AS total, sum(target) AS bad
  FROM (SELECT * FROM numrows UNION ALL SELECT * FROM catrows)
  WHERE clus_num IS NOT NULL GROUP BY 1, 2),
layout AS (
  SELECT var_name, edit_id, clus_num, 'NUM' AS var_type, lb, ub FROM numbins UNION ALL
  SELECT var_name, edit_id, 0, 'NUM', NULL, NULL FROM num UNION ALL
  SELECT DISTINCT var_name, edit_id, cluster, 'CAT', NULL, NULL FROM catmap UNION ALL
  SELECT c.var_name, v.edit_id, 0, 'CAT', NULL, NULL FROM counts c JOIN catvars v
    ON c.var_name = v.var_name WHERE c.clus_num = 0),
full_bins AS (
  SELECT l.var_name, CAST(l.clus_num AS INTEGER) AS clus_num, CAST(l.edit_id AS BIGINT) AS edit_id,
         l.var_type, l.lb, l.ub,
         CAST(coalesce(c.total, 0) AS BIGINT) AS total, CAST(coalesce(c.bad, 0) AS BIGINT) AS bad
  FROM layout l LEFT JOIN counts c ON l.var_name = c.var_name AND l.clus_num = c.clus_num),
stat_base AS (SELECT *, total - bad AS good,
         100.0 * total / nullif(sum(total) OVER w, 0) AS pct_total,
         100.0 * bad / nullif(sum(bad) OVER w, 0) AS pct_bad,
         100.0 * (total - bad) / nullif(sum(total - bad) OVER w, 0) AS pct_good,
         CAST(bad AS DOUBLE) / nullif(total, 0) AS bad_rate FROM full_bins WINDOW w AS (PARTITION BY var_name)),
stored AS (SELECT *, CASE WHEN total = 0 OR pct_bad IS NULL OR pct_good IS NULL THEN NULL
            WHEN pct_bad = 0 AND pct_good = 0 THEN NULL
            WHEN pct_good = 0 THEN CAST('inf' AS DOUBLE)
            WHEN pct_bad = 0 THEN CAST('-inf' AS DOUBLE)
            ELSE ln(pct_bad / pct_good) END AS woe FROM stat_base),
enc AS (
SELECT a.app_id, a.sample_set, a.target, w0.woe AS WOE_amount, w1.woe AS WOE_income, w2.woe AS WOE_age, w3.woe AS WOE_balance, w4.woe AS WOE_max_cpd, w5.woe AS WOE_nocall_day, w6.woe AS WOE_ontime_pay, w7.woe AS WOE_app_count, w8.woe AS WOE_inquiries_3m, w9.woe AS WOE_util_ratio, w10.woe AS WOE_debt_income_pct, w11.woe AS WOE_cus_education, w12.woe AS WOE_other_person_type, w13.woe AS WOE_channel, w14.woe AS WOE_marriage, w15.woe AS WOE_housing, w16.woe AS WOE_cus_sex
FROM (SELECT * FROM applications WHERE cus_sex IS NOT NULL AND other_person_type IS NOT NULL) a
LEFT JOIN stored w0 ON w0.var_name = 'amount' AND ((a.amount IS NULL AND w0.clus_num = 0) OR (a.amount > w0.lb AND a.amount <= w0.ub))
LEFT JOIN stored w1 ON w1.var_name = 'income' AND ((a.income IS NULL AND w1.clus_num = 0) OR (a.income > w1.lb AND a.income <= w1.ub))
LEFT JOIN stored w2 ON w2.var_name = 'age' AND ((a.age IS NULL AND w2.clus_num = 0) OR (a.age > w2.lb AND a.age <= w2.ub))
LEFT JOIN stored w3 ON w3.var_name = 'balance' AND ((a.balance IS NULL AND w3.clus_num = 0) OR (a.balance > w3.lb AND a.balance <= w3.ub))
LEFT JOIN stored w4 ON w4.var_name = 'max_cpd' AND ((a.max_cpd IS NULL AND w4.clus_num = 0) OR (a.max_cpd > w4.lb AND a.max_cpd <= w4.ub))
LEFT JOIN stored w5 ON w5.var_name = 'nocall_day' AND ((a.nocall_day IS NULL AND w5.clus_num = 0) OR (a.nocall_day > w5.lb AND a.nocall_day <= w5.ub))
LEFT JOIN stored w6 ON w6.var_name = 'ontime_pay' AND ((a.ontime_pay IS NULL AND w6.clus_num = 0) OR (a.ontime_pay > w6.lb AND a.ontime_pay <= w6.ub))
LEFT JOIN stored w7 ON w7.var_name = 'app_count' AND ((a.app_count IS NULL AND w7.clus_num = 0) OR (a.app_count > w7.lb AND a.app_count <= w7.ub))
LEFT JOIN stored w8 ON w8.var_name = 'inquiries_3m' AND ((a.inquiries_3m IS NULL AND w8.clus_num = 0) OR (a.inquiries_3m > w8.lb AND a.inquiries_3m <= w8.ub))
LEFT JOIN stored w9 ON w9.var_name = 'util_ratio' AND ((a.util_ratio IS NULL AND w9.clus_num = 0) OR (a.util_ratio > w9.lb AND a.util_ratio <= w9.ub))
LEFT JOIN stored w10 ON w10.var_name = 'debt_income_pct' AND ((a.debt_income_pct IS NULL AND w10.clus_num = 0) OR (a.debt_income_pct > w10.lb AND a.debt_income_pct <= w10.ub))
LEFT JOIN catmap m_w11 ON m_w11.var_name = 'cus_education' AND m_w11.category = a.cus_education
LEFT JOIN stored w11 ON w11.var_name = 'cus_education' AND w11.clus_num = CASE WHEN a.cus_education IS NULL THEN 0 ELSE m_w11.cluster END
LEFT JOIN catmap m_w12 ON m_w12.var_name = 'other_person_type' AND m_w12.category = a.other_person_type
LEFT JOIN stored w12 ON w12.var_name = 'other_person_type' AND w12.clus_num = CASE WHEN a.other_person_type IS NULL THEN 0 ELSE m_w12.cluster END
LEFT JOIN catmap m_w13 ON m_w13.var_name = 'channel' AND m_w13.category = a.channel
LEFT JOIN stored w13 ON w13.var_name = 'channel' AND w13.clus_num = CASE WHEN a.channel IS NULL THEN 0 ELSE m_w13.cluster END
LEFT JOIN catmap m_w14 ON m_w14.var_name = 'marriage' AND m_w14.category = a.marriage
LEFT JOIN stored w14 ON w14.var_name = 'marriage' AND w14.clus_num = CASE WHEN a.marriage IS NULL THEN 0 ELSE m_w14.cluster END
LEFT JOIN catmap m_w15 ON m_w15.var_name = 'housing' AND m_w15.category = a.housing
LEFT JOIN stored w15 ON w15.var_name = 'housing' AND w15.clus_num = CASE WHEN a.housing IS NULL THEN 0 ELSE m_w15.cluster END
LEFT JOIN catmap m_w16 ON m_w16.var_name = 'cus_sex' AND m_w16.category = a.cus_sex
LEFT JOIN stored w16 ON w16.var_name = 'cus_sex' AND w16.clus_num = CASE WHEN a.cus_sex IS NULL THEN 0 ELSE m_w16.cluster END),
scored AS (
SELECT app_id, sample_set, target,
       (SELECT max(coef) FROM model_terms WHERE model_id = 'cash_v1' AND term = 'intercept')
       + coalesce((SELECT max(coef) FROM model_terms WHERE model_id = 'cash_v1' AND term = 'WOE_max_cpd') * WOE_max_cpd, 0)
       + coalesce((SELECT max(coef) FROM model_terms WHERE model_id = 'cash_v1' AND term = 'WOE_app_count') * WOE_app_count, 0)
       + coalesce((SELECT max(coef) FROM model_terms WHERE model_id = 'cash_v1' AND term = 'WOE_ontime_pay') * WOE_ontime_pay, 0)
       + coalesce((SELECT max(coef) FROM model_terms WHERE model_id = 'cash_v1' AND term = 'WOE_cus_education') * WOE_cus_education, 0)
       + coalesce((SELECT max(coef) FROM model_terms WHERE model_id = 'cash_v1' AND term = 'WOE_nocall_day') * WOE_nocall_day, 0)
       + coalesce((SELECT max(coef) FROM model_terms WHERE model_id = 'cash_v1' AND term = 'WOE_income') * WOE_income, 0) AS log_odds
FROM enc)
,
val AS (SELECT target, 1 / (1 + exp(-log_odds)) AS prob FROM scored
        WHERE sample_set = 'validate' AND target IS NOT NULL),
h AS (SELECT prob AS threshold, sum(target) AS pos, sum(1 - target) AS neg FROM val GROUP BY prob),
c AS (SELECT *, sum(pos) OVER (ORDER BY threshold DESC) AS cum_pos,
                sum(neg) OVER (ORDER BY threshold DESC) AS cum_neg,
                sum(pos) OVER () AS p, sum(neg) OVER () AS q FROM h)
, a AS (SELECT sum(neg * ((cum_pos - pos) + pos / 2.0)) / (max(p) * max(q)) AS auc FROM c)
SELECT auc, 2 * auc - 1 AS gini FROM a
