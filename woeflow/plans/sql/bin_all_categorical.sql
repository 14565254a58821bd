WITH tr AS (SELECT * FROM applications WHERE sample_set = 'train' AND target IS NOT NULL),
l AS (
  SELECT 'channel' AS var_name, channel AS category, target FROM tr UNION ALL
  SELECT 'cus_sex', cus_sex, target FROM tr UNION ALL
  SELECT 'cus_education', cus_education, target FROM tr UNION ALL
  SELECT 'other_person_type', other_person_type, target FROM tr UNION ALL
  SELECT 'marriage', marriage, target FROM tr UNION ALL
  SELECT 'housing', housing, target FROM tr UNION ALL
  SELECT 'occupation', occupation, target FROM tr UNION ALL
  SELECT 'province', province, target FROM tr),
c AS (SELECT var_name, category, category IS NULL AS is_missing,
             CAST(count(*) AS BIGINT) AS total, CAST(sum(target) AS BIGINT) AS bad
      FROM l GROUP BY var_name, category),
s AS (SELECT *, total - bad AS good,
         100.0 * total / sum(total) OVER w AS pct_total,
         100.0 * bad / nullif(sum(bad) OVER w, 0) AS pct_bad,
         100.0 * (total - bad) / nullif(sum(total - bad) OVER w, 0) AS pct_good,
         CAST(bad AS DOUBLE) / nullif(total, 0) AS bad_rate FROM c WINDOW w AS (PARTITION BY var_name)),
wv AS (SELECT *, CASE WHEN total = 0 OR pct_bad IS NULL OR pct_good IS NULL THEN NULL
            WHEN pct_bad = 0 AND pct_good = 0 THEN NULL
            WHEN pct_good = 0 THEN CAST('inf' AS DOUBLE)
            WHEN pct_bad = 0 THEN CAST('-inf' AS DOUBLE)
            ELSE ln(pct_bad / pct_good) END AS woe FROM s)
SELECT var_name, category, is_missing,
       CAST(row_number() OVER (PARTITION BY var_name ORDER BY is_missing, bad_rate NULLS LAST, category) AS INTEGER) AS clus_num,
       total, bad, good, pct_total, pct_bad, pct_good, bad_rate, woe,
       (pct_bad - pct_good) * woe / 100 AS iv
FROM wv
