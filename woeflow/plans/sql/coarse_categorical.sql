WITH tr AS (SELECT * FROM applications WHERE sample_set = 'train' AND target IS NOT NULL),
g AS (SELECT unnest(groups) AS g FROM (
        SELECT groups FROM bin_edits WHERE var_name = 'other_person_type' AND decision = 1
        ORDER BY edited_at DESC, edit_id DESC LIMIT 1)),
m AS (SELECT g.category AS category, CAST(g.cluster AS INTEGER) AS cluster FROM g),
r AS (SELECT CASE WHEN tr.other_person_type IS NULL THEN 0 ELSE m.cluster END AS clus_num, tr.target
      FROM tr LEFT JOIN m ON tr.other_person_type = m.category),
c AS (SELECT CAST(clus_num AS INTEGER) AS clus_num, CAST(count(*) AS BIGINT) AS total,
             CAST(sum(target) AS BIGINT) AS bad
      FROM r WHERE clus_num IS NOT NULL GROUP BY 1),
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
SELECT clus_num, total, bad, good, pct_total, pct_bad, pct_good, bad_rate, woe, iv,
       sum(iv) OVER () AS info_val
FROM iv
