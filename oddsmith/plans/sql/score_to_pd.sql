-- uses: score_summary
SELECT
  score,
  1 / (1 + base_odds * pow(2, (score - base_score) / pdo)) AS pd_ttc,
  1 / (1 + exp(-cal_a) * pow(1 / least(greatest(pd_ttc, 1e-6), 1 - 1e-6) - 1, cal_b)) AS pd_pit
FROM (
  SELECT *, unnest((SELECT generate_series(min_score, max_score) FROM score_summary)) AS score
  FROM card_specs
  WHERE card = 'champion'
)
