-- uses: sample_roles, window_events, panel_sanity
SELECT
  l.loan_id,
  orig_year,
  first_payment_date,
  max_age_observed,
  date_diff('month', first_payment_date, as_of_month) >= 23 AS window_complete,
  e.* EXCLUDE (loan_id, max_age_observed),
  if(window_complete, (months_to_default IS NOT NULL)::BIGINT, NULL) AS target_bad_24m,
  if(window_complete, (months_to_default IS NOT NULL OR ever_90dpd_raw IS TRUE)::BIGINT, NULL) AS target_bad_24m_raw,
  sample_role,
  as_of_month
FROM (SELECT *, (SELECT latest_month FROM panel_sanity) AS as_of_month FROM sample_roles) AS l
LEFT JOIN window_events AS e ON e.loan_id = l.loan_id
