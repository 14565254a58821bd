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
own AS (SELECT row_number() OVER () AS rid, * FROM applications WHERE target IS NOT NULL),
num_values AS (
  SELECT * FROM (SELECT rid, sample_set, target, CAST(amount AS DOUBLE) AS amount, CAST(term_months AS DOUBLE) AS term_months, CAST(income AS DOUBLE) AS income, CAST(age AS DOUBLE) AS age, CAST(balance AS DOUBLE) AS balance, CAST(max_cpd AS DOUBLE) AS max_cpd, CAST(nocall_day AS DOUBLE) AS nocall_day, CAST(ontime_pay AS DOUBLE) AS ontime_pay, CAST(app_count AS DOUBLE) AS app_count, CAST(app_count_30d AS DOUBLE) AS app_count_30d, CAST(inquiries_3m AS DOUBLE) AS inquiries_3m, CAST(util_ratio AS DOUBLE) AS util_ratio, CAST(debt_income_pct AS DOUBLE) AS debt_income_pct FROM own)
  UNPIVOT INCLUDE NULLS (x FOR var_name IN (amount, term_months, income, age, balance, max_cpd, nocall_day, ontime_pay, app_count, app_count_30d, inquiries_3m, util_ratio, debt_income_pct))),
cat_values AS (
  SELECT * FROM (SELECT rid, sample_set, target, product, channel, branch_code, province, cus_sex, cus_education, other_person_type, marriage, housing, occupation FROM own)
  UNPIVOT INCLUDE NULLS (x FOR var_name IN (product, channel, branch_code, province, cus_sex, cus_education, other_person_type, marriage, housing, occupation))),
met AS (
  SELECT v.rid, v.sample_set, v.target, v.var_name, CASE WHEN v.x IS NULL THEN 0 ELSE b.clus_num END AS clus
  FROM num_values v JOIN num n ON v.var_name = n.var_name
  LEFT JOIN numbins b ON b.var_name = v.var_name AND v.x > b.lb AND v.x <= b.ub
  UNION ALL
  SELECT v.rid, v.sample_set, v.target, v.var_name, CASE WHEN v.x IS NULL THEN 0 ELSE m.cluster END
  FROM cat_values v JOIN (SELECT DISTINCT var_name FROM catmap) c ON v.var_name = c.var_name
  LEFT JOIN catmap m ON m.var_name = v.var_name AND m.category = v.x),
sizes AS (
  SELECT count(*) FILTER (sample_set = 'train') AS n, sum(target) FILTER (sample_set = 'train') AS bads,
         count(*) FILTER (sample_set = 'test') AS test_n, sum(target) FILTER (sample_set = 'test') AS test_bads
  FROM own),
pairs AS (
  SELECT a.var_name AS var_a, CAST(a.clus AS INTEGER) AS clus_a, b.var_name AS var_b, CAST(b.clus AS INTEGER) AS clus_b,
         count(*) FILTER (a.sample_set = 'train') AS total,
         coalesce(sum(a.target) FILTER (a.sample_set = 'train'), 0) AS bad,
         count(*) FILTER (a.sample_set = 'test') AS test_total,
         coalesce(sum(a.target) FILTER (a.sample_set = 'test'), 0) AS test_bad
  FROM met a JOIN met b ON a.rid = b.rid AND a.var_name < b.var_name
  WHERE a.clus IS NOT NULL AND b.clus IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT var_a, clus_a, var_b, clus_b, total, CAST(bad AS BIGINT) AS bad,
       (CAST(bad AS DOUBLE) / total) / (CAST(bads AS DOUBLE) / n) AS lift, test_total, CAST(test_bad AS BIGINT) AS test_bad,
       (CAST(test_bad AS DOUBLE) / nullif(test_total, 0)) / nullif(CAST(test_bads AS DOUBLE) / test_n, 0) AS test_lift
FROM pairs, sizes
WHERE bads > 0 AND 100 * total >= n AND bad * n >= 2 * bads * total
