SELECT amount, term_months, income, age, balance, max_cpd, nocall_day, ontime_pay, app_count,
       inquiries_3m, util_ratio, debt_income_pct, cus_sex, cus_education, other_person_type,
       marriage, housing, occupation, target
FROM applications
