SELECT imei,
       CASE WHEN len(string_split(a_app_hoby_cash_loan, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_app_hoby_cash_loan, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_app_hoby_cash_loan, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_app_hoby_cash_loan, chr(38))[2]) AS DOUBLE) END END AS app_hoby_cash_loan,
       CASE WHEN len(string_split(a_app_hoby_p2p, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_app_hoby_p2p, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_app_hoby_p2p, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_app_hoby_p2p, chr(38))[2]) AS DOUBLE) END END AS app_hoby_p2p,
       CASE WHEN len(string_split(a_app_hoby_credit_card, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_app_hoby_credit_card, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_app_hoby_credit_card, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_app_hoby_credit_card, chr(38))[2]) AS DOUBLE) END END AS app_hoby_credit_card,
       CASE WHEN len(string_split(a_app_hoby_lottery, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_app_hoby_lottery, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_app_hoby_lottery, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_app_hoby_lottery, chr(38))[2]) AS DOUBLE) END END AS app_hoby_lottery,
       CASE WHEN len(string_split(a_app_hoby_stock, '&')) = 2 THEN CASE WHEN regexp_full_match(trim(string_split(a_app_hoby_stock, chr(38))[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(string_split(a_app_hoby_stock, chr(38))[2]) AS DOUBLE)) THEN TRY_CAST(trim(string_split(a_app_hoby_stock, chr(38))[2]) AS DOUBLE) END END AS app_hoby_stock
FROM device_profiles
