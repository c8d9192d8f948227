-- uses: validation_metrics, score_psi
SELECT
  segment AS sample_role,
  n,
  bads,
  round_even(10000 * bads / n, 0) / 10000 AS bad_rate,
  round_even(COLUMNS(['mean_pd', 'auc', 'gini', 'ks', 'gini_credit_score_only']), 4),
  (SELECT min(orig_year) || '-' || max(orig_year) FROM model_loans) AS as_of_vintages,
  (SELECT array_to_string([term.feature FOR term IN coefficients], ',') FROM card_specs WHERE card = 'champion')
    AS features,
  (SELECT round_even(max(psi), 4) FROM score_psi) AS max_score_psi,
  (SELECT coalesce(string_agg(orig_year, ',' ORDER BY orig_year), '') FROM score_psi WHERE psi >= 0.25)
    AS vintages_with_score_shift
FROM validation_metrics
WHERE level = 'sample_role'
