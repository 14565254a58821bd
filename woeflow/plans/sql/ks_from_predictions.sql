WITH valid AS (
  SELECT * FROM samples WHERE input_key NOT IN (
    SELECT input_key FROM samples WHERE imei IS NULL OR length(imei) < 10 OR length(imei) > 16)),
p AS (SELECT v.input_key, v.recall_date, v.label,
             CASE WHEN len(string_split(d.a_app_hoby_cash_loan, '&')) = 2
                  THEN CASE WHEN regexp_full_match(trim(string_split(d.a_app_hoby_cash_loan, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(d.a_app_hoby_cash_loan, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(d.a_app_hoby_cash_loan, chr(38))[2]) AS DOUBLE) END END AS pred
      FROM valid v LEFT JOIN device_profiles d ON v.imei = d.imei),
r AS (SELECT *, row_number() OVER (ORDER BY pred DESC, input_key, recall_date) AS rank, count(*) OVER () AS n
      FROM p WHERE label IS NOT NULL AND pred IS NOT NULL),
b AS (SELECT label, CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rank - 1) * 10 + (n - 1) - 1) // (n - 1)) END AS INTEGER) AS bucket FROM r),
per AS (SELECT bucket, CAST(count(*) AS BIGINT) AS total, CAST(sum(label) AS BIGINT) AS bad,
               CAST(count(*) - sum(label) AS BIGINT) AS good FROM b GROUP BY bucket),
cum AS (SELECT *, CAST(bad AS DOUBLE) / total AS bad_rate,
               sum(bad) OVER (ORDER BY bucket) / sum(bad) OVER () AS cum_bad_pct,
               sum(good) OVER (ORDER BY bucket) / sum(good) OVER () AS cum_good_pct,
               sum(total) OVER (ORDER BY bucket) / sum(total) OVER () AS cum_total_pct
        FROM per)
SELECT bucket, total, bad, good, bad_rate, cum_bad_pct, cum_good_pct, cum_total_pct,
       cum_bad_pct - cum_good_pct AS ks, cum_bad_pct / cum_total_pct AS lift
FROM cum
