-- uses: book, loan_bins
SELECT
  loan_id,
  sample_role,
  bins['credit_score'] AS bin_credit_score,
  bins['orig_ltv'] AS bin_orig_ltv,
  bins['orig_cltv'] AS bin_orig_cltv,
  bins['orig_dti'] AS bin_orig_dti,
  bins['orig_interest_rate'] AS bin_orig_interest_rate,
  bins['rate_spread'] AS bin_rate_spread,
  bins['orig_upb'] AS bin_orig_upb,
  bins['num_borrowers'] AS bin_num_borrowers,
  bins['mi_pct'] AS bin_mi_pct,
  bins['occupancy_status'] AS bin_occupancy_status,
  bins['loan_purpose'] AS bin_loan_purpose,
  bins['channel'] AS bin_channel,
  bins['property_type'] AS bin_property_type,
  bins['first_time_homebuyer_flag'] AS bin_first_time_homebuyer_flag,
  bins['term_bucket'] AS bin_term_bucket,
  bins['num_units'] AS bin_num_units,
  bins['relief_refi_flag'] AS bin_relief_refi_flag,
  bins['has_secondary_financing'] AS bin_has_secondary_financing
FROM book
JOIN (SELECT row_id, map(list(feature), list(bin)) AS bins FROM loan_bins GROUP BY row_id) USING (row_id)
