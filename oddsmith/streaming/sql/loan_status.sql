-- uses: month_flags
SELECT
  loan_id,
  max(loan_age) AS max_age_observed,
  count(DISTINCT loan_age) AS ages_seen,
  bool_or(is_reo OR credit_exit OR late AND NOT excused) IS TRUE AS bad_event,
  bool_or(is_reo OR credit_exit OR late) IS TRUE AS bad_event_raw,
  min(loan_age) FILTER (is_reo OR credit_exit OR late AND NOT excused) AS months_to_default
FROM month_flags
WHERE loan_id IS NOT NULL AND loan_age BETWEEN 0 AND 24
GROUP BY loan_id
