-- One row per loan of the modelling book and stored card.
-- uses: book, loan_bins, card_features
SELECT
  book.*,
  card,
  score,
  bins,
  points,
  1 / (1 + base_odds * pow(2, (score - base_score) / pdo)) AS exact_pd,
  round(exact_pd, 6) AS pd,
  1 / (1 + exp(-cal_a) * pow(1 / least(greatest(pd, 1e-6), 1 - 1e-6) - 1, cal_b)) AS pd_pit,
  1 / (1 + exp(-cal_a) * pow(1 / least(greatest(exact_pd, 1e-6), 1 - 1e-6) - 1, cal_b)) AS lookup_pd_pit
FROM (
  SELECT
    row_id,
    card,
    sum(coalesce(points, neutral_points))::BIGINT AS score,
    map(list(feature), list(bin)) AS bins,
    map(list(feature), list(coalesce(points, neutral_points))) AS points
  FROM loan_bins
  JOIN card_features USING (feature)
  LEFT JOIN card_points USING (card, feature, bin)
  GROUP BY row_id, card
)
JOIN card_specs USING (card)
JOIN book USING (row_id)
