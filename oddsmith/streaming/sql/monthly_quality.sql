-- uses: typed_performance
SELECT
  period_month,
  count(*) AS perf_rows,
  count(*) FILTER (dq_status_raw = 'XX') AS unreported,
  count(*) FILTER (dq_months IS NULL AND dq_status_raw NOT IN ('RA', 'XX')) AS unparsed,
  count(*) FILTER (loan_age < 0) AS negative_age,
  sum(current_upb) AS total_upb
FROM typed_performance
GROUP BY period_month
