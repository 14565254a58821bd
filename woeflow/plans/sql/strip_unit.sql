WITH p AS (SELECT imei, a_cpl_dvm_scsize AS s FROM device_profiles),
b AS (SELECT imei, CASE WHEN suffix(s, '英寸') THEN trim(left(s, length(s) - 2)) END AS body FROM p)
SELECT imei,
       CASE WHEN regexp_full_match(body, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(body AS DOUBLE))
            THEN TRY_CAST(body AS DOUBLE) END AS size
FROM b
