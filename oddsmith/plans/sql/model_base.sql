-- uses: loan_features, loan_outcomes
SELECT
  loan_id, orig_year, orig_quarter, sample_role, target_bad_24m,
  credit_score, orig_ltv, orig_cltv, orig_dti, orig_interest_rate,
  (sign(excess) * ((abs(excess) + peers * 50000) // (peers * 100000)) * 0.0001)::DECIMAL(18, 9) AS rate_spread,
  orig_upb, num_borrowers, mi_pct, occupancy_status, loan_purpose, channel, property_type, first_time_homebuyer_flag,
  term_bucket, num_units, relief_refi_flag, has_secondary_financing, vantage_score4, property_state
FROM (
  SELECT
    *,
    count(rate_units) OVER peer_group AS peers,
    rate_units * peers - sum(rate_units) OVER peer_group AS excess
  FROM loan_features
  JOIN (SELECT loan_id, sample_role, target_bad_24m FROM loan_outcomes) USING (loan_id)
  WINDOW peer_group AS (PARTITION BY orig_year, orig_quarter, term_bucket)
)
