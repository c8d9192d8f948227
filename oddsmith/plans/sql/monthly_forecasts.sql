-- Each month's open loans, carried forward twelve times by the roll rates of the 36 months before.
-- uses: month_states
WITH RECURSIVE marked AS (
  SELECT *, state IN ('credit_exit', 'reo', '6+', '5', '4', '3') AS bad FROM month_states WHERE loan_id IS NOT NULL
),
endings AS (
  SELECT loan_id, min(period_month) AS ended, arg_min(bad, period_month) AS defaulted
  FROM marked
  WHERE bad OR state = 'other_exit'
  GROUP BY loan_id
),
open_months AS (FROM marked LEFT JOIN endings USING (loan_id) WHERE ended IS NULL OR period_month < ended),
held AS (
  SELECT
    period_month, state, count(*) AS loans,
    count(*) FILTER (defaulted AND ended <= period_month + INTERVAL 12 MONTH) AS defaults
  FROM open_months
  GROUP BY ALL
),
steps AS (
  SELECT later.period_month AS seen, earlier.state AS source, later.state AS target, later.bad, count(*) AS n
  FROM open_months AS earlier
  JOIN marked AS later
    ON later.loan_id = earlier.loan_id AND later.period_month = earlier.period_month + INTERVAL 1 MONTH
  GROUP BY ALL
),
rates AS MATERIALIZED (
  SELECT
    period_month, source, target, bad,
    sum(sum(n)) OVER (PARTITION BY period_month, source) AS moves, sum(n) / moves AS rate
  FROM (SELECT DISTINCT period_month FROM held)
  JOIN steps ON seen <= period_month AND seen > period_month - INTERVAL 36 MONTH
  GROUP BY period_month, source, target, bad
),
spread AS (
  SELECT period_month, state, 0 AS ahead, state AS source, false AS bad, 1::DOUBLE AS mass FROM held
  UNION ALL
  SELECT period_month, state, ahead + 1, target, rates.bad, sum(mass * rate)
  FROM spread
  JOIN rates USING (period_month, source)
  WHERE ahead < 12
  GROUP BY ALL
)
SELECT
  period_month, state, loans, coalesce(moves, 0)::BIGINT AS moves, default_probability, exit_probability, defaults,
  loans * default_probability AS expected_defaults
FROM held
LEFT JOIN (SELECT DISTINCT period_month, source AS state, moves FROM rates) USING (period_month, state)
LEFT JOIN (
  SELECT
    period_month, state,
    sum(mass * bad::INT) AS default_probability, sum(mass * (source = 'other_exit')::INT) AS exit_probability
  FROM spread
  WHERE ahead > 0
  GROUP BY ALL
) USING (period_month, state)
