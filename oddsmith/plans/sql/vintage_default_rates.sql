-- uses: loan_outcomes
SELECT
  orig_year,
  array_to_string(list_sort(list(DISTINCT sample_role)), ',') AS roles,
  count(*) AS loans,
  count(target_bad_24m) AS labeled,
  count(*) FILTER (target_bad_24m = 1) AS bads,
  round((100 * sum(target_bad_24m_raw) / nullif(labeled, 0))::DECIMAL(38, 11), 3)::DOUBLE AS bad_rate_raw_pct,
  round((100 * bads / nullif(labeled, 0))::DECIMAL(38, 11), 3)::DOUBLE AS bad_rate_pct,
  round((100 * count(*) FILTER (any_forbearance) / loans)::DECIMAL(38, 11), 2)::DOUBLE AS pct_ever_forbearance
FROM loan_outcomes
GROUP BY orig_year
