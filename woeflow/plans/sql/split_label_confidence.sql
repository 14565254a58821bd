WITH p AS (SELECT imei, string_split(a_cpl_indm_gend_s, '&') AS parts FROM device_profiles)
SELECT imei,
       CASE WHEN len(parts) = 2 THEN parts[1] END AS label,
       CASE WHEN len(parts) = 2 AND regexp_full_match(trim(parts[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(parts[2]) AS DOUBLE))
            THEN TRY_CAST(trim(parts[2]) AS DOUBLE) END AS confidence
FROM p
