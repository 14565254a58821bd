WITH ranked AS (
  SELECT input_key, recall_date, feature,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS num,
         row_number() OVER (PARTITION BY input_key, recall_date, feature
                            ORDER BY load_ts, value ASC NULLS LAST) AS rn
  FROM factor_values
  WHERE feature IN ('ds_a_ind', 'apa_000', 'apa_001', 'ds_b_ind', 'apb_000', 'ds_c_ind', 'apc_000', 'cr_q01')
), firsts AS (SELECT * FROM ranked WHERE rn = 1),
keys AS (SELECT DISTINCT input_key, recall_date FROM factor_values),
wide AS (SELECT k.input_key, k.recall_date,
       max(CASE WHEN feature = 'ds_a_ind' THEN num END) AS ds_a_ind,
       max(CASE WHEN feature = 'apa_000' THEN num END) AS apa_000,
       max(CASE WHEN feature = 'apa_001' THEN num END) AS apa_001,
       max(CASE WHEN feature = 'ds_b_ind' THEN num END) AS ds_b_ind,
       max(CASE WHEN feature = 'apb_000' THEN num END) AS apb_000,
       max(CASE WHEN feature = 'ds_c_ind' THEN num END) AS ds_c_ind,
       max(CASE WHEN feature = 'apc_000' THEN num END) AS apc_000,
       max(CASE WHEN feature = 'cr_q01' THEN num END) AS cr_q01
FROM keys k LEFT JOIN firsts f ON k.input_key = f.input_key AND k.recall_date = f.recall_date
GROUP BY k.input_key, k.recall_date)
SELECT input_key, recall_date, ds_a_ind,
       CASE WHEN ds_a_ind IS NOT NULL THEN coalesce(apa_000, 0) END AS apa_000,
       CASE WHEN ds_a_ind IS NOT NULL THEN coalesce(apa_001, 0) END AS apa_001,
       ds_b_ind,
       CASE WHEN ds_b_ind IS NOT NULL THEN coalesce(apb_000, 0) END AS apb_000,
       ds_c_ind,
       CASE WHEN ds_c_ind IS NOT NULL THEN coalesce(apc_000, 0) END AS apc_000,
       cr_q01
FROM wide
