-- uses: single_loans
WITH young AS (
  SELECT
    *,
    date_diff('month', first_payment_date, as_of_month) + 1 AS age,
    (SELECT list(months_to_default) FROM single_loans WHERE sample_role = 'train' AND target_bad_24m = 1) AS bad_ages
  FROM single_loans
  WHERE NOT window_complete
)
SELECT
  orig_year,
  orig_quarter,
  count(*) AS loans,
  count(*) FILTER (months_to_default <= age) AS early_bads,
  sum(q) AS expected_early_bads,
  sum(pd_pit) AS expected_bads_24m,
  (early_bads - expected_early_bads) / nullif(sqrt(sum(q * (1 - q))), 0) AS z,
  CASE WHEN z IS NULL THEN 'n/a' WHEN abs(z) < 1.96 THEN 'green' WHEN abs(z) < 2.58 THEN 'amber' ELSE 'red' END
    AS traffic_light
FROM (SELECT *, pd_pit * len([bad FOR bad IN bad_ages IF bad <= age]) / len(bad_ages) AS q FROM young)
WHERE q IS NOT NULL
GROUP BY orig_year, orig_quarter
