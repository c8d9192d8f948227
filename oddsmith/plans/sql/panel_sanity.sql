-- uses: typed_performance
SELECT
  count(*) AS perf_rows,
  count(DISTINCT loan_id) AS loans_with_history,
  min(period_month) AS first_month,
  max(period_month) AS latest_month,
  count(*) - count(period_month) AS null_months
FROM typed_performance
