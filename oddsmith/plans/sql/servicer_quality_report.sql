-- uses: typed_loans, typed_performance
SELECT
  servicer_name,
  report_year,
  count(*) AS perf_rows,
  count(DISTINCT loan_id) AS loans,
  count(*) FILTER (dq_status_raw = 'XX') AS unreported,
  count(*) FILTER (dq_months IS NULL AND dq_status_raw NOT IN ('RA', 'XX')) AS unparsed,
  count(*) FILTER (loan_age < 0) AS negative_age,
  count(*) FILTER (orphan) AS orphan_rows,
  count(*) FILTER (copy_no = 2) AS duplicate_months,
  count(*) / sum(count(*)) OVER (PARTITION BY report_year) AS share_of_year
FROM (
  SELECT
    *,
    year(period_month) AS report_year,
    NOT EXISTS (FROM typed_loans AS l WHERE l.loan_id = p.loan_id) AS orphan,
    row_number() OVER (PARTITION BY servicer_name, loan_id, period_month) AS copy_no
  FROM typed_performance AS p
)
GROUP BY servicer_name, report_year
