-- uses: month_flags
WITH paused AS (
  SELECT *, period_month - to_months(row_number() OVER (PARTITION BY loan_id ORDER BY period_month)::INT) AS run
  FROM (SELECT DISTINCT loan_id, period_month FROM month_flags WHERE excused AND period_month IS NOT NULL)
),
episodes AS (
  SELECT loan_id, min(period_month) AS start_month, max(period_month) AS end_month, count(*) AS months
  FROM paused
  GROUP BY loan_id, run
),
later_rows AS (
  SELECT *, date_diff('month', end_month, period_month) AS since_end
  FROM episodes
  JOIN month_flags USING (loan_id)
  WHERE period_month >= start_month
)
SELECT
  loan_id,
  start_month,
  end_month,
  months,
  max(dq_months) FILTER (since_end <= 0) AS max_dq_months,
  min(period_month) FILTER (since_end <= 24 AND (late AND NOT excused OR is_reo OR credit_exit)) AS default_month,
  CASE
    WHEN default_month IS NOT NULL THEN 'defaulted'
    WHEN count(zero_balance_code) FILTER (since_end <= 24) > 0 THEN 'exited'
    WHEN max(since_end) >= 24 THEN 'survived'
    ELSE 'open'
  END AS outcome
FROM later_rows
GROUP BY loan_id, start_month, end_month, months
