-- Monthly records with the tests that the default definition is made of.
-- uses: typed_performance
SELECT
  *,
  dq_months >= 3 AS late,
  borrower_assistance_code = 'F' AS forborne,
  dq_due_to_disaster = 'Y' AS disaster,
  forborne IS TRUE OR disaster IS TRUE AS excused,
  zero_balance_code IN ('02', '03', '09', '15') AS credit_exit
FROM typed_performance
