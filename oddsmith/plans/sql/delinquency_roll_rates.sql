-- uses: month_states
SELECT
  earlier.state AS from_state,
  later.state AS to_state,
  count(*) AS moves,
  moves / sum(moves) OVER (PARTITION BY from_state) AS roll_rate
FROM month_states AS earlier
JOIN month_states AS later
  ON later.loan_id = earlier.loan_id AND later.period_month = earlier.period_month + INTERVAL 1 MONTH
GROUP BY from_state, to_state
