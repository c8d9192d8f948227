-- uses: loan_outcomes
SELECT
  sample_role,
  count(*) AS loans,
  count(*) FILTER (target_bad_24m = 1) AS bads,
  round((100 * bads / nullif(count(target_bad_24m), 0))::DECIMAL(38, 11), 3)::DOUBLE AS bad_rate_pct,
  min(orig_year) AS from_year,
  max(orig_year) AS to_year
FROM loan_outcomes
GROUP BY sample_role
