-- uses: loan_outcomes
SELECT
  orig_year,
  count(target_bad_24m) AS labeled,
  count(*) FILTER (target_bad_24m_raw = 1) AS raw_bads,
  count(*) FILTER (target_bad_24m = 1) AS bads,
  count(*) FILTER (excused AND dq90_while_in_forbearance) AS excused_forbearance,
  count(*) FILTER (excused AND dq90_while_in_forbearance IS NOT TRUE) AS excused_disaster,
  count(*) FILTER (excused) / nullif(raw_bads, 0) AS excused_share,
  count(months_to_default) FILTER (target_bad_24m IS NULL) AS immature_defaults
FROM (SELECT *, target_bad_24m_raw = 1 AND target_bad_24m = 0 AS excused FROM loan_outcomes)
GROUP BY orig_year
