WITH cells AS (
  SELECT input_key, recall_date, feature, count(*) AS n, min(value) AS value
  FROM factor_values GROUP BY input_key, recall_date, feature
), single AS (
  SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
                 THEN TRY_CAST(trim(value) AS DOUBLE) END AS num
  FROM cells WHERE n = 1
)
SELECT input_key, recall_date,
       max(CASE WHEN feature = 'ds_a_ind' THEN num END) AS ds_a_ind,
       max(CASE WHEN feature = 'apa_000' THEN num END) AS apa_000,
       max(CASE WHEN feature = 'apa_001' THEN num END) AS apa_001,
       max(CASE WHEN feature = 'ds_b_ind' THEN num END) AS ds_b_ind,
       max(CASE WHEN feature = 'apb_000' THEN num END) AS apb_000,
       max(CASE WHEN feature = 'ds_c_ind' THEN num END) AS ds_c_ind,
       max(CASE WHEN feature = 'apc_000' THEN num END) AS apc_000,
       max(CASE WHEN feature = 'cr_q01' THEN num END) AS cr_q01
FROM single GROUP BY input_key, recall_date
