-- uses: woe_table, card_features, iv_ranking, stability_screen
SELECT
  feature, bin, n AS train_loans, pct_pop, bad_rate, woe,
  coalesce(points, neutral_points) AS points,
  iv_ranking.iv AS feature_iv, strength, median_yearly_csi, coef AS model_coefficient
FROM card_features
JOIN woe_table USING (feature)
JOIN iv_ranking USING (feature)
JOIN stability_screen USING (feature)
LEFT JOIN card_points USING (card, feature, bin)
WHERE card = 'champion'
