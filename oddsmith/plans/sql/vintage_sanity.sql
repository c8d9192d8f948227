-- uses: typed_loans
SELECT
  orig_year,
  count(*) AS loans,
  round(avg(credit_score)) AS avg_fico,
  round((100 * avg((credit_score IS NULL)::INT))::DECIMAL(38, 11), 2)::DOUBLE AS pct_fico_missing,
  round((100 * avg((orig_dti IS NULL)::INT))::DECIMAL(38, 11), 2)::DOUBLE AS pct_dti_missing,
  round((avg(orig_interest_rate))::DECIMAL(38, 11), 2)::DOUBLE AS avg_rate
FROM typed_loans
GROUP BY orig_year
