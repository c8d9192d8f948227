-- uses: priced_loans, bin_rules, card_features
WITH prepared AS (
  SELECT * REPLACE (
    CASE channel = 'R' WHEN true THEN 'RETAIL' WHEN false THEN 'THIRD_PARTY' END AS channel,
    rate_spread::VARCHAR::DOUBLE AS rate_spread
  )
  FROM priced_loans
),
binned AS (
  SELECT
    row_id,
    feature,
    CASE
      WHEN kind = 'categorical' THEN coalesce(level_bins[level], fallback)
      WHEN value IS NULL THEN 'MISSING'
      ELSE intervals[len([edge FOR edge IN edges IF edge < value]) + 1]
    END AS bin
  FROM (
    SELECT row_id, feature, value::DOUBLE AS value, NULL AS level
    FROM prepared
    UNPIVOT INCLUDE NULLS (value FOR feature IN (credit_score, orig_cltv, orig_dti, rate_spread, num_borrowers))
    UNION ALL
    SELECT row_id, feature, NULL, coalesce(level, 'MISSING')
    FROM prepared
    UNPIVOT INCLUDE NULLS (level FOR feature IN (loan_purpose, channel, property_type, term_bucket))
  )
  JOIN bin_rules USING (feature)
),
totals AS (
  SELECT
    row_id,
    card,
    sum(coalesce(points, neutral_points))::BIGINT AS score,
    count(*) - count(points) AS neutral_features
  FROM binned
  JOIN card_features USING (feature)
  LEFT JOIN card_points USING (card, feature, bin)
  WHERE card = 'champion'
  GROUP BY row_id, card
)
SELECT
  loan_id,
  orig_year,
  rate_spread,
  score,
  round(1 / (1 + base_odds * pow(2, (score - base_score) / pdo)), 6) AS pd,
  1 / (1 + exp(-cal_a) * pow(1 / least(greatest(pd, 1e-6), 1 - 1e-6) - 1, cal_b)) AS pd_pit,
  neutral_features
FROM totals
JOIN card_specs USING (card)
JOIN priced_loans USING (row_id)
