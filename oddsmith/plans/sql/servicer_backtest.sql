-- uses: score_raw_originations, loan_outcomes, typed_performance
SELECT
  servicer_name,
  count(*) AS loans,
  sum(target_bad_24m)::BIGINT AS bads,
  sum(pd_pit) AS expected_bads,
  (bads - expected_bads) / sqrt(nullif(sum(pd_pit * (1 - pd_pit)), 0)) AS z,
  CASE WHEN z IS NULL THEN 'n/a' WHEN abs(z) < 1.96 THEN 'green' WHEN abs(z) < 2.58 THEN 'amber' ELSE 'red' END
    AS traffic_light
FROM (FROM loan_outcomes QUALIFY count(*) OVER (PARTITION BY loan_id) = 1)
JOIN score_raw_originations USING (loan_id)
LEFT JOIN (
  SELECT DISTINCT ON (loan_id) loan_id, servicer_name
  FROM typed_performance
  WHERE period_month IS NOT NULL AND servicer_name IS NOT NULL
  ORDER BY loan_id, period_month, servicer_name
) USING (loan_id)
WHERE target_bad_24m IS NOT NULL
GROUP BY servicer_name
