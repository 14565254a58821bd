SELECT imei,
       CASE WHEN a_gbm_bhm_purb_purw IS NOT NULL THEN (SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_purw, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_purw, '&'), 1) AS i))
              WHERE e[1] = 'deals' ORDER BY i LIMIT 1) END AS deals,
       CASE WHEN a_gbm_bhm_purb_purw IS NOT NULL THEN (SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_purw, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_purw, '&'), 1) AS i))
              WHERE e[1] = 'mall' ORDER BY i LIMIT 1) END AS mall,
       CASE WHEN a_gbm_bhm_purb_purw IS NOT NULL THEN (SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_purw, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_purw, '&'), 1) AS i))
              WHERE e[1] = 'guide' ORDER BY i LIMIT 1) END AS guide,
       CASE WHEN a_gbm_bhm_purb_purw IS NOT NULL THEN (SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_purw, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_purw, '&'), 1) AS i))
              WHERE e[1] = 'luxury' ORDER BY i LIMIT 1) END AS luxury,
       CASE WHEN a_gbm_bhm_purb_purw IS NOT NULL THEN (SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_purw, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_purw, '&'), 1) AS i))
              WHERE e[1] = 'digital' ORDER BY i LIMIT 1) END AS digital,
       CAST(len(string_split(a_gbm_bhm_purb_purw, '&')) AS VARCHAR) AS n_entries
FROM device_profiles
