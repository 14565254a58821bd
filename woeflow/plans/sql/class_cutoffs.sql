WITH tr AS (SELECT * FROM applications WHERE sample_set = 'train' AND target IS NOT NULL),
e AS (SELECT * FROM (VALUES (1, 18.0, 25.0), (2, 25.0, 35.0), (3, 35.0, 45.0), (4, 45.0, 65.0))
      AS t(clus_num, lbound, ubound)),
c AS (SELECT CAST(e.clus_num AS INTEGER) AS clus_num, CAST(e.lbound AS DOUBLE) AS lbound,
             CAST(e.ubound AS DOUBLE) AS ubound,
             CAST(count(*) AS BIGINT) AS total, CAST(sum(target) AS BIGINT) AS bad
      FROM tr JOIN e ON (tr.age > e.lbound OR (e.clus_num = 1 AND tr.age >= e.lbound)) AND tr.age <= e.ubound
      GROUP BY 1, 2, 3),
s AS (SELECT *, total - bad AS good,
         100.0 * total / sum(total) OVER w AS pct_total,
         100.0 * bad / nullif(sum(bad) OVER w, 0) AS pct_bad,
         100.0 * (total - bad) / nullif(sum(total - bad) OVER w, 0) AS pct_good,
         CAST(bad AS DOUBLE) / nullif(total, 0) AS bad_rate FROM c WINDOW w AS ()),
wv AS (SELECT *, CASE WHEN total = 0 OR pct_bad IS NULL OR pct_good IS NULL THEN NULL
            WHEN pct_bad = 0 AND pct_good = 0 THEN NULL
            WHEN pct_good = 0 THEN CAST('inf' AS DOUBLE)
            WHEN pct_bad = 0 THEN CAST('-inf' AS DOUBLE)
            ELSE ln(pct_bad / pct_good) END AS woe FROM s)
SELECT clus_num, lbound, ubound, total, bad, good, pct_total, pct_bad, pct_good, bad_rate, woe,
       (pct_bad - pct_good) * woe / 100 AS iv
FROM wv
