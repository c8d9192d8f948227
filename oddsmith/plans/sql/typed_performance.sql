-- Monthly records, trimmed and typed, without those whose month is unreadable.
SELECT
  loan_sequence_number AS loan_id,
  CASE WHEN monthly_reporting_period ~ '^[0-9]{4}(0[1-9]|1[0-2])$' AND monthly_reporting_period >= '0001'
    THEN strptime(monthly_reporting_period, '%Y%m')::DATE END AS period_month,
  TRY_CAST(regexp_extract(current_actual_upb, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') AS DECIMAL(38, 9)) AS current_upb,
  current_loan_delinquency_status AS dq_status_raw,
  TRY_CAST(regexp_extract(current_loan_delinquency_status, '^[+-]?[0-9]+$') AS BIGINT) AS dq_months,
  current_loan_delinquency_status = 'RA' AS is_reo,
  TRY_CAST(regexp_extract(loan_age, '^[+-]?[0-9]+$') AS BIGINT) AS loan_age,
  TRY_CAST(regexp_extract(remaining_months_to_maturity, '^[+-]?[0-9]+$') AS BIGINT) AS remaining_months,
  nullif(modification_flag, '') AS modification_flag,
  nullif(zero_balance_code, '') AS zero_balance_code,
  CASE WHEN zero_balance_effective_date ~ '^[0-9]{4}(0[1-9]|1[0-2])$' AND zero_balance_effective_date >= '0001'
    THEN strptime(zero_balance_effective_date, '%Y%m')::DATE END AS zero_balance_date,
  TRY_CAST(regexp_extract(current_interest_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') AS DECIMAL(18, 9))
    AS current_interest_rate,
  TRY_CAST(regexp_extract(nullif(estimated_ltv, '999'), '^[+-]?[0-9]+$') AS BIGINT) AS estimated_ltv,
  nullif(payment_deferral, '') AS payment_deferral,
  nullif(delinquency_due_to_disaster, '') AS dq_due_to_disaster,
  nullif(borrower_assistance_status_code, '') AS borrower_assistance_code,
  TRY_CAST(regexp_extract(actual_loss, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') AS DECIMAL(38, 9)) AS actual_loss,
  nullif(mi_cancellation_indicator, '7') AS mi_cancellation_indicator,
  nullif(servicer_name, '') AS servicer_name
FROM (SELECT regexp_replace(COLUMNS(*), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') FROM perf_raw)
WHERE monthly_reporting_period IS NULL OR period_month IS NOT NULL
