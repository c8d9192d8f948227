-- One row per loan and candidate: a numeric value or a categorical level.
-- uses: book
SELECT row_id, orig_year, sample_role, target_bad_24m, in_sample, feature, value::DOUBLE AS value, NULL AS level
FROM book UNPIVOT INCLUDE NULLS (value FOR feature IN (
  credit_score, orig_ltv, orig_cltv, orig_dti, orig_interest_rate, rate_spread, orig_upb, num_borrowers, mi_pct
))
UNION ALL
SELECT row_id, orig_year, sample_role, target_bad_24m, in_sample, feature, NULL, coalesce(level, 'MISSING')
FROM book UNPIVOT INCLUDE NULLS (level FOR feature IN (
  occupancy_status, loan_purpose, channel, property_type, first_time_homebuyer_flag, term_bucket, num_units,
  relief_refi_flag, has_secondary_financing
))
