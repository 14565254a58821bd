WITH valid AS (
  SELECT * FROM samples WHERE input_key NOT IN (
    SELECT input_key FROM samples WHERE imei IS NULL OR length(imei) < 10 OR length(imei) > 16)),
p AS (SELECT v.input_key, v.recall_date, v.label, d.* EXCLUDE (imei)
      FROM valid v LEFT JOIN device_profiles d ON v.imei = d.imei)
SELECT input_key, recall_date, label,
       nullif(a_cid_model, '') AS ONL_cid_model_C,
       nullif(a_cpl_dvm_brad, '') AS ONL_cpl_dvm_brad_C,
       nullif(a_cpl_dvm_os, '') AS ONL_cpl_dvm_os_C,
       nullif(a_cpl_dvm_isp, '') AS ONL_cpl_dvm_isp_C,
       CASE WHEN len(string_split(a_app_hoby_cash_loan, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_app_hoby_cash_loan, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_app_hoby_cash_loan, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_app_hoby_cash_loan, chr(38))[2]) AS DOUBLE) END END AS ONL_app_hoby_cash_loan_N,
       CASE WHEN len(string_split(a_app_hoby_p2p, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_app_hoby_p2p, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_app_hoby_p2p, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_app_hoby_p2p, chr(38))[2]) AS DOUBLE) END END AS ONL_app_hoby_p2p_N,
       CASE WHEN len(string_split(a_app_hoby_credit_card, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_app_hoby_credit_card, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_app_hoby_credit_card, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_app_hoby_credit_card, chr(38))[2]) AS DOUBLE) END END AS ONL_app_hoby_credit_card_N,
       CASE WHEN len(string_split(a_app_hoby_lottery, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_app_hoby_lottery, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_app_hoby_lottery, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_app_hoby_lottery, chr(38))[2]) AS DOUBLE) END END AS ONL_app_hoby_lottery_N,
       CASE WHEN len(string_split(a_app_hoby_stock, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_app_hoby_stock, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_app_hoby_stock, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_app_hoby_stock, chr(38))[2]) AS DOUBLE) END END AS ONL_app_hoby_stock_N,
       CASE WHEN len(string_split(a_cpl_dvm_reso, '*')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_cpl_dvm_reso, '*')[1]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_cpl_dvm_reso, '*')[1]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_cpl_dvm_reso, '*')[1]) AS DOUBLE) END * CASE WHEN regexp_full_match(trim(string_split(a_cpl_dvm_reso, '*')[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_cpl_dvm_reso, '*')[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_cpl_dvm_reso, '*')[2]) AS DOUBLE) END END AS CON_cpl_dvm_reso_N,
       CASE WHEN suffix(a_cpl_dvm_scsize, '英寸') THEN CASE WHEN regexp_full_match(trim(trim(left(a_cpl_dvm_scsize, length(a_cpl_dvm_scsize) - 2))), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(trim(left(a_cpl_dvm_scsize, length(a_cpl_dvm_scsize) - 2))) AS DOUBLE)) THEN TRY_CAST(trim(trim(left(a_cpl_dvm_scsize, length(a_cpl_dvm_scsize) - 2))) AS DOUBLE) END END AS CON_cpl_dvm_scsize_N,
       CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(a_cpl_dvm_time), '([0-9]{4})年([0-9]{1,2})月(([0-9]{1,2})日)?') THEN CAST(regexp_extract(trim(a_cpl_dvm_time), '年([0-9]{1,2})月', 1) AS INTEGER) WHEN regexp_full_match(trim(a_cpl_dvm_time), '([0-9]{4})年') THEN 1 WHEN regexp_full_match(trim(a_cpl_dvm_time), '[0-9]{6}') THEN CAST(substr(trim(a_cpl_dvm_time), 5, 2) AS INTEGER) END) BETWEEN 1 AND 12 THEN 12 * (year(recall_date) - (CASE WHEN regexp_full_match(trim(a_cpl_dvm_time), '([0-9]{4})年([0-9]{1,2})月(([0-9]{1,2})日)?') OR regexp_full_match(trim(a_cpl_dvm_time), '([0-9]{4})年') OR regexp_full_match(trim(a_cpl_dvm_time), '[0-9]{6}') THEN CAST(substr(trim(a_cpl_dvm_time), 1, 4) AS INTEGER) END)) + (month(recall_date) - (CASE WHEN regexp_full_match(trim(a_cpl_dvm_time), '([0-9]{4})年([0-9]{1,2})月(([0-9]{1,2})日)?') THEN CAST(regexp_extract(trim(a_cpl_dvm_time), '年([0-9]{1,2})月', 1) AS INTEGER) WHEN regexp_full_match(trim(a_cpl_dvm_time), '([0-9]{4})年') THEN 1 WHEN regexp_full_match(trim(a_cpl_dvm_time), '[0-9]{6}') THEN CAST(substr(trim(a_cpl_dvm_time), 5, 2) AS INTEGER) END)) END AS DOUBLE) AS CON_cpl_dvm_time_N,
       CASE WHEN len(string_split(a_cpl_indm_gend_s, '&')) = 2 THEN nullif(string_split(a_cpl_indm_gend_s, '&')[1], '') END AS CON_cpl_indm_gend_s_C,
       CASE WHEN len(string_split(a_cpl_indm_gend_s, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_cpl_indm_gend_s, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_cpl_indm_gend_s, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_cpl_indm_gend_s, chr(38))[2]) AS DOUBLE) END END AS CON_cpl_indm_gend_s_CONF_N,
       CASE WHEN len(string_split(a_cpl_indm_age_c5, '&')) = 2 THEN nullif(string_split(a_cpl_indm_age_c5, '&')[1], '') END AS CON_cpl_indm_age_c5_C,
       CASE WHEN len(string_split(a_cpl_indm_age_c5, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_cpl_indm_age_c5, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_cpl_indm_age_c5, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_cpl_indm_age_c5, chr(38))[2]) AS DOUBLE) END END AS CON_cpl_indm_age_c5_CONF_N,
       CASE WHEN len(string_split(a_fim_fism_incl, '&')) = 2 THEN nullif(string_split(a_fim_fism_incl, '&')[1], '') END AS CON_fim_fism_incl_C,
       CASE WHEN len(string_split(a_fim_fism_incl, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_fim_fism_incl, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_fim_fism_incl, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_fim_fism_incl, chr(38))[2]) AS DOUBLE) END END AS CON_fim_fism_incl_CONF_N,
       CASE WHEN len(string_split(a_fim_fism_conl_cir, '&')) = 2 THEN nullif(string_split(a_fim_fism_conl_cir, '&')[1], '') END AS CON_fim_fism_conl_cir_C,
       CASE WHEN len(string_split(a_fim_fism_conl_cir, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_fim_fism_conl_cir, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_fim_fism_conl_cir, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_fim_fism_conl_cir, chr(38))[2]) AS DOUBLE) END END AS CON_fim_fism_conl_cir_CONF_N,
       CASE WHEN a_gbm_bhm_purb_purw IS NOT NULL THEN (SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_purw, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_purw, '&'), 1) AS i))
              WHERE e[1] = 'deals' ORDER BY i LIMIT 1) END AS CON_gbm_bhm_purb_purw_deals_N,
       CASE WHEN a_gbm_bhm_purb_purw IS NOT NULL THEN (SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_purw, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_purw, '&'), 1) AS i))
              WHERE e[1] = 'mall' ORDER BY i LIMIT 1) END AS CON_gbm_bhm_purb_purw_mall_N,
       CASE WHEN a_gbm_bhm_purb_purw IS NOT NULL THEN (SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_purw, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_purw, '&'), 1) AS i))
              WHERE e[1] = 'guide' ORDER BY i LIMIT 1) END AS CON_gbm_bhm_purb_purw_guide_N,
       CASE WHEN a_gbm_bhm_purb_purw IS NOT NULL THEN (SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_purw, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_purw, '&'), 1) AS i))
              WHERE e[1] = 'luxury' ORDER BY i LIMIT 1) END AS CON_gbm_bhm_purb_purw_luxury_N,
       CASE WHEN a_gbm_bhm_purb_purw IS NOT NULL THEN (SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_purw, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_purw, '&'), 1) AS i))
              WHERE e[1] = 'digital' ORDER BY i LIMIT 1) END AS CON_gbm_bhm_purb_purw_digital_N,
       CAST(len(string_split(a_gbm_bhm_purb_purw, '&')) AS VARCHAR) AS CON_gbm_bhm_purb_purw_CNT_C,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'outdoor' ORDER BY i LIMIT 1), 0) END AS CON_gbm_bhm_purb_pref_outdoor_N,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'mother' ORDER BY i LIMIT 1), 0) END AS CON_gbm_bhm_purb_pref_mother_N,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'books' ORDER BY i LIMIT 1), 0) END AS CON_gbm_bhm_purb_pref_books_N,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'beauty' ORDER BY i LIMIT 1), 0) END AS CON_gbm_bhm_purb_pref_beauty_N,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'sports' ORDER BY i LIMIT 1), 0) END AS CON_gbm_bhm_purb_pref_sports_N,
       CASE WHEN a_gbm_bhm_purb_pref IS NOT NULL THEN nullif((SELECT CASE WHEN regexp_full_match(trim(e[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(e[2]) AS DOUBLE)) THEN TRY_CAST(trim(e[2]) AS DOUBLE) END FROM (SELECT string_split(x, ',') AS e, i FROM
                (SELECT unnest(string_split(a_gbm_bhm_purb_pref, '&')) AS x, generate_subscripts(string_split(a_gbm_bhm_purb_pref, '&'), 1) AS i))
              WHERE e[1] = 'pets' ORDER BY i LIMIT 1), 0) END AS CON_gbm_bhm_purb_pref_pets_N
FROM p
