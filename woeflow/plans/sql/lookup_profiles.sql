WITH valid AS (
  SELECT * FROM samples
  WHERE input_key NOT IN (
    SELECT input_key FROM samples
    WHERE imei IS NULL OR length(imei) < 10 OR length(imei) > 16)
)
SELECT s.input_key, s.imei, s.recall_date, s.label,
       p.a_cid_model AS cid_model, p.a_cpl_dvm_brad AS cpl_dvm_brad, p.a_cpl_dvm_os AS cpl_dvm_os,
       p.a_cpl_dvm_isp AS cpl_dvm_isp, p.a_cpl_dvm_reso AS cpl_dvm_reso,
       p.a_cpl_dvm_scsize AS cpl_dvm_scsize, p.a_cpl_dvm_time AS cpl_dvm_time,
       p.a_cpl_indm_gend_s AS cpl_indm_gend_s, p.a_cpl_indm_age_c5 AS cpl_indm_age_c5,
       p.a_fim_fism_incl AS fim_fism_incl, p.a_fim_fism_conl_cir AS fim_fism_conl_cir,
       p.a_gbm_bhm_purb_purw AS gbm_bhm_purb_purw, p.a_gbm_bhm_purb_pref AS gbm_bhm_purb_pref,
       p.a_app_hoby_cash_loan AS app_hoby_cash_loan, p.a_app_hoby_p2p AS app_hoby_p2p,
       p.a_app_hoby_credit_card AS app_hoby_credit_card, p.a_app_hoby_lottery AS app_hoby_lottery,
       p.a_app_hoby_stock AS app_hoby_stock, p.a_app_hoby_taxi AS app_hoby_taxi
FROM valid s LEFT JOIN device_profiles p ON s.imei = p.imei
