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
GROUP BY k.input_key, k.recall_date),
valid AS (
  SELECT * FROM samples
  WHERE input_key NOT IN (
    SELECT input_key FROM samples
    WHERE imei IS NULL OR length(imei) < 10 OR length(imei) > 16)
)
, prof AS (SELECT s.input_key, s.imei, s.recall_date, s.label,
       p.a_cid_model AS cid_model, p.a_cpl_dvm_brad AS cpl_dvm_brad, p.a_cpl_dvm_os AS cpl_dvm_os,
       p.a_cpl_dvm_isp AS cpl_dvm_isp, p.a_cpl_dvm_reso AS cpl_dvm_reso,
       p.a_cpl_dvm_scsize AS cpl_dvm_scsize, p.a_cpl_dvm_time AS cpl_dvm_time,
       p.a_cpl_indm_gend_s AS cpl_indm_gend_s, p.a_cpl_indm_age_c5 AS cpl_indm_age_c5,
       p.a_fim_fism_incl AS fim_fism_incl, p.a_fim_fism_conl_cir AS fim_fism_conl_cir,
       p.a_gbm_bhm_purb_purw AS gbm_bhm_purb_purw, p.a_gbm_bhm_purb_pref AS gbm_bhm_purb_pref,
       p.a_app_hoby_cash_loan AS app_hoby_cash_loan, p.a_app_hoby_p2p AS app_hoby_p2p,
       p.a_app_hoby_credit_card AS app_hoby_credit_card, p.a_app_hoby_lottery AS app_hoby_lottery,
       p.a_app_hoby_stock AS app_hoby_stock, p.a_app_hoby_taxi AS app_hoby_taxi
FROM valid s LEFT JOIN device_profiles p ON s.imei = p.imei)
SELECT coalesce(p.input_key, w.input_key) AS input_key, coalesce(p.recall_date, w.recall_date) AS recall_date,
       p.label, CASE WHEN p.input_key IS NOT NULL THEN 1 END AS bt_mark,
       CASE WHEN w.input_key IS NOT NULL THEN 1 END AS v2_mark,
       p.cid_model, p.cpl_dvm_brad, p.cpl_dvm_os, p.cpl_dvm_isp, p.cpl_dvm_reso, p.cpl_dvm_scsize,
       p.cpl_dvm_time, p.cpl_indm_gend_s, p.cpl_indm_age_c5, p.fim_fism_incl, p.fim_fism_conl_cir,
       p.gbm_bhm_purb_purw, p.gbm_bhm_purb_pref, p.app_hoby_cash_loan, p.app_hoby_p2p,
       p.app_hoby_credit_card, p.app_hoby_lottery, p.app_hoby_stock, p.app_hoby_taxi,
       w.ds_a_ind, w.apa_000, w.apa_001, w.ds_b_ind, w.apb_000, w.ds_c_ind, w.apc_000, w.cr_q01
FROM prof p FULL JOIN wide w ON p.input_key = w.input_key AND p.recall_date = w.recall_date
