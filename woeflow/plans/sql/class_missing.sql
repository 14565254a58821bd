WITH tr AS (SELECT * FROM applications WHERE sample_set = 'train' AND target IS NOT NULL),
c AS (SELECT CAST(CASE WHEN income IS NULL THEN 4 WHEN income <= 3000 THEN 1
                       WHEN income <= 8000 THEN 2 ELSE 3 END AS INTEGER) AS clus_num,
             CAST(count(*) AS BIGINT) AS total, CAST(sum(target) AS BIGINT) AS bad
      FROM tr GROUP BY 1),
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
SELECT clus_num, clus_num = 4 AS is_missing, total, bad, good, pct_total, pct_bad, pct_good,
       bad_rate, woe, (pct_bad - pct_good) * woe / 100 AS iv
FROM wv
