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
            ELSE ln(pct_bad / pct_good) END AS woe FROM stat_base)
SELECT var_name, clus_num, edit_id, total, bad, good, pct_total, woe,
       (pct_bad - pct_good) * woe / 100 AS iv
FROM stored
