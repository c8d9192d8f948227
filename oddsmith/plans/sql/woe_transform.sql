-- uses: book, loan_weights
SELECT
  loan_id,
  sample_role,
  target_bad_24m,
  weights['credit_score'] AS woe_credit_score,
  weights['orig_ltv'] AS woe_orig_ltv,
  weights['orig_cltv'] AS woe_orig_cltv,
  weights['orig_dti'] AS woe_orig_dti,
  weights['orig_interest_rate'] AS woe_orig_interest_rate,
  weights['rate_spread'] AS woe_rate_spread,
  weights['orig_upb'] AS woe_orig_upb,
  weights['num_borrowers'] AS woe_num_borrowers,
  weights['mi_pct'] AS woe_mi_pct,
  weights['occupancy_status'] AS woe_occupancy_status,
  weights['loan_purpose'] AS woe_loan_purpose,
  weights['channel'] AS woe_channel,
  weights['property_type'] AS woe_property_type,
  weights['first_time_homebuyer_flag'] AS woe_first_time_homebuyer_flag,
  weights['term_bucket'] AS woe_term_bucket,
  weights['num_units'] AS woe_num_units,
  weights['relief_refi_flag'] AS woe_relief_refi_flag,
  weights['has_secondary_financing'] AS woe_has_secondary_financing
FROM book
JOIN (SELECT row_id, map(list(feature), list(woe)) AS weights FROM loan_weights GROUP BY row_id) USING (row_id)
