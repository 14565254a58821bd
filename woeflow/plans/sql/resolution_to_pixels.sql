WITH p AS (SELECT imei, string_split(a_cpl_dvm_reso, '*') AS parts FROM device_profiles),
n AS (
  SELECT imei, parts,
         CASE WHEN len(parts) = 2 AND regexp_full_match(trim(parts[1]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(parts[1]) AS DOUBLE) END AS w,
         CASE WHEN len(parts) = 2 AND regexp_full_match(trim(parts[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(parts[2]) AS DOUBLE) END AS h
  FROM p)
SELECT imei, w * h AS pixels FROM n
