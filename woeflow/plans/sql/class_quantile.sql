WITH tr AS (SELECT * FROM applications WHERE sample_set = 'train' AND target IS NOT NULL),
q AS (SELECT quantile_cont(balance, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS e FROM tr),
bins AS (SELECT CAST(i AS INTEGER) AS clus_num, e[i] AS lbound, e[i + 1] AS ubound
         FROM q, range(1, 11) t(i)),
c AS (SELECT b.clus_num, b.lbound, b.ubound, CAST(count(tr.balance) AS BIGINT) AS total,
             CAST(coalesce(sum(tr.target), 0) AS BIGINT) AS bad
      FROM bins b LEFT JOIN tr ON (tr.balance > b.lbound OR (b.clus_num = 1 AND tr.balance >= b.lbound))
                              AND tr.balance <= b.ubound
      GROUP BY 1, 2, 3),
s AS (SELECT *, total - bad AS good,
         100.0 * total / nullif(sum(total) OVER w, 0) AS pct_total,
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
