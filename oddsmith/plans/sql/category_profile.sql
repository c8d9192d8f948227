-- uses: typed_loans
SELECT
  orig_year,
  field,
  value,
  count(*) AS n,
  round((100 * count(*) / sum(count(*)) OVER (PARTITION BY orig_year, field))::DECIMAL(38, 11), 2)::DOUBLE AS pct
FROM (
  UNPIVOT (
    SELECT orig_year, coalesce(COLUMNS([
      'channel', 'occupancy_status', 'loan_purpose', 'property_type', 'first_time_homebuyer_flag',
      'special_eligibility_program', 'relief_refinance_indicator', 'property_valuation_method'
    ]), '<MISSING>')
    FROM typed_loans
  ) ON COLUMNS(* EXCLUDE orig_year) INTO NAME field VALUE value
)
GROUP BY orig_year, field, value
