-- uses: monthly_forecasts, typed_performance
SELECT
  *,
  CASE WHEN default_probability BETWEEN 1e-6 AND 1 - 1e-6
    THEN (defaults - expected_defaults) / sqrt(expected_defaults * (1 - default_probability))
  END AS z,
  CASE WHEN z IS NULL THEN 'n/a' WHEN abs(z) < 1.96 THEN 'green' WHEN abs(z) < 2.58 THEN 'amber' ELSE 'red' END AS light
FROM monthly_forecasts
WHERE period_month + INTERVAL 12 MONTH <= (SELECT max(period_month) FROM typed_performance)
