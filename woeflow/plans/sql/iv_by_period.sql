WITH l AS (
  SELECT batch_no AS period, 'channel' AS var_name, channel AS category, target FROM applications WHERE target IS NOT NULL UNION ALL
  SELECT batch_no AS period, 'cus_sex' AS var_name, cus_sex AS category, target FROM applications WHERE target IS NOT NULL UNION ALL
  SELECT batch_no AS period, 'cus_education' AS var_name, cus_education AS category, target FROM applications WHERE target IS NOT NULL UNION ALL
  SELECT batch_no AS period, 'other_person_type' AS var_name, other_person_type AS category, target FROM applications WHERE target IS NOT NULL UNION ALL
  SELECT batch_no AS period, 'marriage' AS var_name, marriage AS category, target FROM applications WHERE target IS NOT NULL UNION ALL
  SELECT batch_no AS period, 'housing' AS var_name, housing AS category, target FROM applications WHERE target IS NOT NULL UNION ALL
  SELECT batch_no AS period, 'occupation' AS var_name, occupation AS category, target FROM applications WHERE target IS NOT NULL UNION ALL
  SELECT batch_no AS period, 'province' AS var_name, province AS category, target FROM applications WHERE target IS NOT NULL),
c AS (SELECT period, var_name, category, count(*) AS total, sum(target) AS bad FROM l GROUP BY ALL),
s AS (SELECT *, 100.0 * bad / nullif(sum(bad) OVER w, 0) AS pct_bad,
             100.0 * (total - bad) / nullif(sum(total - bad) OVER w, 0) AS pct_good
      FROM c WINDOW w AS (PARTITION BY period, var_name)),
v AS (SELECT *, CASE WHEN pct_bad IS NULL OR pct_good IS NULL THEN NULL
                     WHEN pct_bad = 0 AND pct_good = 0 THEN NULL
                     WHEN pct_good = 0 THEN CAST('inf' AS DOUBLE) WHEN pct_bad = 0 THEN CAST('-inf' AS DOUBLE)
                     ELSE ln(pct_bad / pct_good) END AS woe FROM s),
i AS (SELECT *, (pct_bad - pct_good) * woe / 100 AS iv FROM v)
SELECT period, var_name, sum(CASE WHEN isfinite(iv) THEN iv END) AS info_val, CAST(sum(total) AS BIGINT) AS n_rows
FROM i GROUP BY period, var_name
