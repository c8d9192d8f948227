-- uses: model_base
SELECT
  sample_role,
  count(*) AS loans,
  count(*) FILTER (target_bad_24m = 1) AS bads,
  round((avg(rate_spread))::DECIMAL(38, 11), 4)::DOUBLE AS avg_spread,
  round((100 * count(vantage_score4) / loans)::DECIMAL(38, 11), 2)::DOUBLE AS pct_with_vantage
FROM model_base
GROUP BY sample_role
