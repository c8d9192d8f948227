-- Loans with an id, and their rate spread rounded in whole-number arithmetic.
-- uses: loan_features
SELECT
  *,
  count(rate_units) OVER peer_group AS peers,
  rate_units * peers - sum(rate_units) OVER peer_group AS excess,
  (sign(excess) * ((abs(excess) + peers * 50000) // (peers * 100000)) * 0.0001)::DECIMAL(18, 9) AS rate_spread,
  row_number() OVER () AS row_id
FROM loan_features
WHERE loan_id IS NOT NULL
WINDOW peer_group AS (PARTITION BY orig_year, orig_quarter, term_bucket)
