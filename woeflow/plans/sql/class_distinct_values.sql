WITH tr AS (SELECT * FROM applications WHERE sample_set = 'train' AND target IS NOT NULL),
h AS (SELECT inquiries_3m AS v, count(*) AS t, sum(target) AS b FROM tr
      WHERE inquiries_3m IS NOT NULL GROUP BY 1),
f AS (SELECT *, CASE WHEN v = min(v) OVER () OR (b > 0 AND b < t) THEN 1 ELSE 0 END AS st FROM h),
g AS (SELECT *, sum(st) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clus FROM f),
c AS (SELECT CAST(clus AS INTEGER) AS clus_num, min(v) AS min_value, max(v) AS max_value,
             CAST(sum(t) AS BIGINT) AS total, CAST(sum(b) AS BIGINT) AS bad FROM g GROUP BY 1),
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
SELECT clus_num, min_value, max_value, total, bad, good, pct_total, pct_bad, pct_good, bad_rate,
       woe, (pct_bad - pct_good) * woe / 100 AS iv
FROM wv
