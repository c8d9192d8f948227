-- uses: loan_outcomes
SELECT
  orig_year,
  loan_age,
  count(*) AS labeled,
  count(*) FILTER (months_to_default = loan_age) AS new_bads,
  count(*) FILTER (months_to_default <= loan_age) AS cumulative_bads,
  cumulative_bads / labeled AS cumulative_bad_rate
FROM (SELECT *, unnest(range(25)) AS loan_age FROM loan_outcomes)
WHERE orig_year IS NOT NULL AND target_bad_24m IS NOT NULL
GROUP BY orig_year, loan_age
