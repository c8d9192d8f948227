-- Typed loans with the features that follow from their own row.
-- uses: typed_loans
SELECT
  * REPLACE (num_units::VARCHAR AS num_units, orig_upb::VARCHAR::DOUBLE AS orig_upb),
  if(orig_loan_term <= 180, 'TERM_15Y_OR_LESS', if(orig_loan_term <= 240, 'TERM_16_20Y', 'TERM_OVER_20Y'))
    AS term_bucket,
  if(relief_refinance_indicator = 'Y', 'Y', 'N') AS relief_refi_flag,
  if(orig_cltv > orig_ltv, 'Y', 'N') AS has_secondary_financing,
  (orig_interest_rate::DECIMAL(38, 9) * 1000000000)::HUGEINT AS rate_units
FROM typed_loans
