SELECT imei,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'outdoor' ORDER BY i LIMIT 1), 0) END AS outdoor,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'mother' ORDER BY i LIMIT 1), 0) END AS mother,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'books' ORDER BY i LIMIT 1), 0) END AS books,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'beauty' ORDER BY i LIMIT 1), 0) END AS beauty,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'sports' ORDER BY i LIMIT 1), 0) END AS sports,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'pets' ORDER BY i LIMIT 1), 0) END AS pets
FROM device_profiles
