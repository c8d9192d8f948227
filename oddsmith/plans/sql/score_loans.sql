-- uses: champion_scores
SELECT
  loan_id, orig_year, orig_quarter, sample_role, target_bad_24m, score, pd,
  credit_score, vantage_score4, property_state,
  points['credit_score'] AS pts_credit_score, bins['credit_score'] AS bin_credit_score,
  points['orig_cltv'] AS pts_orig_cltv, bins['orig_cltv'] AS bin_orig_cltv,
  points['orig_dti'] AS pts_orig_dti, bins['orig_dti'] AS bin_orig_dti,
  points['rate_spread'] AS pts_rate_spread, bins['rate_spread'] AS bin_rate_spread,
  points['num_borrowers'] AS pts_num_borrowers, bins['num_borrowers'] AS bin_num_borrowers,
  points['loan_purpose'] AS pts_loan_purpose, bins['loan_purpose'] AS bin_loan_purpose,
  points['channel'] AS pts_channel, bins['channel'] AS bin_channel,
  points['property_type'] AS pts_property_type, bins['property_type'] AS bin_property_type,
  points['term_bucket'] AS pts_term_bucket, bins['term_bucket'] AS bin_term_bucket
FROM champion_scores
