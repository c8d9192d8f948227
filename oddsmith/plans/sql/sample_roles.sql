-- uses: typed_loans, panel_sanity
SELECT
  loan_id,
  orig_year,
  first_payment_date,
  CASE
    WHEN (date_diff('month', first_payment_date, (SELECT latest_month FROM panel_sanity)) >= 23) IS NOT TRUE
      THEN 'monitor'
    WHEN orig_year >= 2022 THEN 'oot_recent'
    WHEN orig_year >= 2020 THEN 'covid_holdout'
    WHEN orig_year >= 2016 THEN 'oot'
    ELSE if(('0x' || md5(loan_id)[:8])::BIGINT % 10 < 7, 'train', 'test')
  END AS sample_role
FROM typed_loans
