-- The gravest state of every loan in every month.
-- uses: month_flags
SELECT
  loan_id,
  period_month,
  CASE
    WHEN bool_or(credit_exit) THEN 'credit_exit'
    WHEN bool_or(is_reo) THEN 'reo'
    WHEN count(zero_balance_code) > 0 THEN 'other_exit'
    WHEN max(dq_months) FILTER (NOT excused) >= 6 THEN '6+'
    WHEN max(dq_months) FILTER (NOT excused) > 0 THEN (max(dq_months) FILTER (NOT excused))::VARCHAR
    WHEN max(dq_months) > 0 THEN 'excused'
    WHEN max(dq_months) = 0 THEN 'current'
    ELSE 'unknown'
  END AS state
FROM month_flags
GROUP BY loan_id, period_month
