-- uses: winning_updates
SELECT
  loan_id, period_month, update_id, received_at::TIMESTAMP AS received_at, current_upb, dq_status_raw, loan_age,
  zero_balance_code, borrower_assistance_code, servicer_name, versions
FROM winning_updates
