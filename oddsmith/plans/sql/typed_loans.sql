-- Origination records, trimmed and typed, without those whose id hides the vintage.
SELECT
  loan_sequence_number AS loan_id,
  2000 + TRY_CAST(loan_sequence_number[2:3] AS BIGINT) AS orig_year,
  TRY_CAST(loan_sequence_number[5] AS BIGINT) AS orig_quarter,
  CASE WHEN credit_score ~ '^[+-]?[0-9]+$' AND TRY_CAST(credit_score AS BIGINT) BETWEEN 300 AND 850
    THEN credit_score::BIGINT END AS credit_score,
  CASE WHEN vantage_score4 ~ '^[+-]?[0-9]+$' AND TRY_CAST(vantage_score4 AS BIGINT) BETWEEN 300 AND 850
    THEN vantage_score4::BIGINT END AS vantage_score4,
  CASE WHEN first_payment_date ~ '^[0-9]{4}(0[1-9]|1[0-2])$' AND first_payment_date >= '0001'
    THEN strptime(first_payment_date, '%Y%m')::DATE END AS first_payment_date,
  CASE WHEN maturity_date ~ '^[0-9]{4}(0[1-9]|1[0-2])$' AND maturity_date >= '0001'
    THEN strptime(maturity_date, '%Y%m')::DATE END AS maturity_date,
  nullif(first_time_homebuyer_flag, '9') AS first_time_homebuyer_flag,
  nullif(msa, '') AS msa,
  TRY_CAST(regexp_extract(nullif(mi_pct, '999'), '^[+-]?[0-9]+$') AS BIGINT) AS mi_pct,
  TRY_CAST(regexp_extract(nullif(num_units, '99'), '^[+-]?[0-9]+$') AS BIGINT) AS num_units,
  nullif(occupancy_status, '9') AS occupancy_status,
  TRY_CAST(regexp_extract(nullif(orig_cltv, '999'), '^[+-]?[0-9]+$') AS BIGINT) AS orig_cltv,
  TRY_CAST(regexp_extract(nullif(orig_dti, '999'), '^[+-]?[0-9]+$') AS BIGINT) AS orig_dti,
  TRY_CAST(regexp_extract(orig_upb, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') AS DECIMAL(38, 9)) AS orig_upb,
  TRY_CAST(regexp_extract(nullif(orig_ltv, '999'), '^[+-]?[0-9]+$') AS BIGINT) AS orig_ltv,
  TRY_CAST(regexp_extract(orig_interest_rate, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') AS DECIMAL(18, 9))
    AS orig_interest_rate,
  nullif(channel, '9') AS channel,
  nullif(ppm_flag, '') AS ppm_flag,
  nullif(amortization_type, '') AS amortization_type,
  nullif(property_state, '') AS property_state,
  nullif(property_type, '99') AS property_type,
  nullif(postal_code, '') AS postal_code_3digit,
  nullif(loan_purpose, '9') AS loan_purpose,
  TRY_CAST(regexp_extract(orig_loan_term, '^[+-]?[0-9]+$') AS BIGINT) AS orig_loan_term,
  TRY_CAST(regexp_extract(nullif(num_borrowers, '99'), '^[+-]?[0-9]+$') AS BIGINT) AS num_borrowers,
  nullif(seller_name, '') AS seller_name,
  nullif(super_conforming_flag, '') AS super_conforming_flag,
  nullif(special_eligibility_program, '') AS special_eligibility_program,
  nullif(relief_refinance_indicator, '') AS relief_refinance_indicator,
  nullif(property_valuation_method, '7') AS property_valuation_method,
  nullif(interest_only_indicator, '') AS interest_only_indicator
FROM (SELECT regexp_replace(COLUMNS(*), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') FROM orig_raw)
WHERE loan_sequence_number IS NULL OR (loan_sequence_number[2:3] || loan_sequence_number[5]) ~ '^[0-9]{3}$'
