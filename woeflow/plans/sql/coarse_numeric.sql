WITH tr AS (SELECT * FROM applications WHERE sample_set = 'train' AND target IS NOT NULL),
f AS (SELECT * FROM (VALUES (1, '-inf', '0', false), (2, '0', '7', false), (3, '7', '30', false),
                            (4, '30', 'inf', false), (5, NULL, NULL, true))
      AS t(clus_num, lb, ub, is_missing)),
r AS (SELECT CASE WHEN max_cpd IS NULL THEN 5 WHEN max_cpd <= 0 THEN 1 WHEN max_cpd <= 7 THEN 2
                  WHEN max_cpd <= 30 THEN 3 ELSE 4 END AS clus_num, target FROM tr),
c AS (SELECT CAST(f.clus_num AS INTEGER) AS clus_num, CAST(f.lb AS DOUBLE) AS lbound,
             CAST(f.ub AS DOUBLE) AS ubound, f.is_missing,
             CAST(count(r.clus_num) AS BIGINT) AS total, CAST(coalesce(sum(r.target), 0) AS BIGINT) AS bad
      FROM f LEFT JOIN r ON f.clus_num = r.clus_num GROUP BY 1, 2, 3, 4),
s AS (SELECT *, total - bad AS good,
         100.0 * total / sum(total) OVER w AS pct_total,
         100.0 * bad / nullif(sum(bad) OVER w, 0) AS pct_bad,
         100.0 * (total - bad) / nullif(sum(total - bad) OVER w, 0) AS pct_good,
         CAST(bad AS DOUBLE) / nullif(total, 0) AS bad_rate FROM c WINDOW w AS ()),
wv AS (SELECT *, CASE WHEN total = 0 OR pct_bad IS NULL OR pct_good IS NULL THEN NULL
            WHEN pct_bad = 0 AND pct_good = 0 THEN NULL
            WHEN pct_good = 0 THEN CAST('inf' AS DOUBLE)
            WHEN pct_bad = 0 THEN CAST('-inf' AS DOUBLE)
            ELSE ln(pct_bad / pct_good) END AS woe FROM s),
iv AS (SELECT *, (pct_bad - pct_good) * woe / 100 AS iv FROM wv)
SELECT clus_num, lbound, ubound, is_missing, total, bad, good, pct_total, pct_bad, pct_good,
       bad_rate, woe, iv, sum(iv) OVER () AS info_val
FROM iv
