WITH v AS (SELECT * FROM samples WHERE input_key NOT IN (
    SELECT input_key FROM samples WHERE imei IS NULL OR length(imei) < 10 OR length(imei) > 16)),
p AS (SELECT v.input_key, v.recall_date, trim(d.a_cpl_dvm_time) AS t
      FROM v LEFT JOIN device_profiles d ON v.imei = d.imei),
ym AS (SELECT *,
         CASE WHEN regexp_full_match(t, '([0-9]{4})年([0-9]{1,2})月(([0-9]{1,2})日)?') THEN CAST(regexp_extract(t, '^([0-9]{4})', 1) AS INTEGER)
              WHEN regexp_full_match(t, '([0-9]{4})年') THEN CAST(regexp_extract(t, '^([0-9]{4})', 1) AS INTEGER)
              WHEN regexp_full_match(t, '[0-9]{6}') THEN CAST(substr(t, 1, 4) AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(t, '([0-9]{4})年([0-9]{1,2})月(([0-9]{1,2})日)?') THEN CAST(regexp_extract(t, '年([0-9]{1,2})月', 1) AS INTEGER)
              WHEN regexp_full_match(t, '([0-9]{4})年') THEN 1
              WHEN regexp_full_match(t, '[0-9]{6}') THEN CAST(substr(t, 5, 2) AS INTEGER) END AS m
      FROM p)
SELECT input_key, recall_date,
       CAST(CASE WHEN m BETWEEN 1 AND 12 THEN 12 * (year(recall_date) - y) + (month(recall_date) - m) END AS INTEGER) AS months
FROM ym
