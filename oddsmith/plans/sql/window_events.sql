-- uses: month_flags
SELECT
  loan_id,
  max(loan_age) AS max_age_observed,
  bool_or(late) AS ever_90dpd_raw,
  bool_or(late AND NOT excused) AS ever_90dpd,
  bool_or(is_reo) AS ever_reo,
  bool_or(credit_exit) AS credit_termination,
  count(zero_balance_code) > 0 AS left_pool,
  bool_or(zero_balance_code = '01') AS prepaid,
  bool_or(forborne) AS any_forbearance,
  bool_or(late AND forborne) AS dq90_while_in_forbearance,
  bool_or(disaster) AS any_disaster_dq,
  bool_or(modification_flag IN ('Y', 'P')) AS any_modification,
  min(loan_age) FILTER (late AND NOT excused OR is_reo OR credit_exit) AS months_to_default
FROM month_flags
WHERE loan_age BETWEEN 0 AND 24
GROUP BY loan_id
