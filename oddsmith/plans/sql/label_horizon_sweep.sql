-- uses: typed_loans, month_flags, panel_sanity
WITH events AS (
  SELECT
    loan_id,
    horizon,
    bool_or(late AND NOT excused OR is_reo OR credit_exit) AS bad,
    bool_or(late OR is_reo OR credit_exit) AS raw_bad
  FROM (SELECT *, unnest([12, 18, 24, 36]) AS horizon FROM month_flags)
  WHERE loan_age BETWEEN 0 AND horizon
  GROUP BY loan_id, horizon
),
windows AS (
  SELECT *, date_diff('month', first_payment_date, (SELECT latest_month FROM panel_sanity)) >= horizon - 1 AS complete
  FROM (SELECT *, unnest([12, 18, 24, 36])::BIGINT AS horizon FROM typed_loans)
)
SELECT
  horizon,
  orig_year,
  count(*) AS loans,
  count(*) FILTER (complete) AS labeled,
  count(*) FILTER (complete AND bad) AS bads,
  count(*) FILTER (complete AND raw_bad) AS raw_bads,
  bads / nullif(labeled, 0) AS bad_rate
FROM windows
LEFT JOIN events USING (loan_id, horizon)
GROUP BY horizon, orig_year
