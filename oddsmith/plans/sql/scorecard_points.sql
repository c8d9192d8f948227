-- uses: card_features, woe_table
SELECT card, feature, bin, woe, points, stored_points, points - stored_points AS points_change
FROM (
  SELECT
    card,
    feature,
    bin,
    woe,
    round_even(base_score / k - pdo / ln(2) * (coef * woe + (intercept + ln(base_odds)) / k), 0)::BIGINT AS points,
    coalesce(card_points.points, neutral_points) AS stored_points
  FROM card_features
  JOIN woe_table USING (feature)
  LEFT JOIN card_points USING (card, feature, bin)
)
