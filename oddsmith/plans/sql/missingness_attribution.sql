-- uses: typed_loans
SELECT
  orig_year,
  count(*) - count(orig_dti) AS dti_missing,
  count(*) FILTER (orig_dti IS NULL AND relief_refinance_indicator = 'Y') AS missing_and_relief_refi,
  round((100 * missing_and_relief_refi / nullif(dti_missing, 0))::DECIMAL(38, 11), 1)::DOUBLE
    AS pct_of_missing_explained
FROM typed_loans
WHERE orig_year BETWEEN 2008 AND 2016
GROUP BY orig_year
