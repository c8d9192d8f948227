-- uses: segment_drift
SELECT orig_year, loans, roles, psi, status
FROM (
  SELECT orig_year, count(*) AS loans, array_to_string(list_sort(list(DISTINCT sample_role)), ',') AS roles
  FROM model_loans
  GROUP BY orig_year
)
JOIN segment_drift USING (orig_year)
WHERE level = 'vintage'
