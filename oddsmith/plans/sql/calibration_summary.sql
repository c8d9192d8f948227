-- uses: champion_scores
SELECT
  sample_role,
  pd_type,
  count(*) AS loans,
  sum(target_bad_24m)::BIGINT AS bads,
  avg(target_bad_24m) AS actual_bad_rate,
  avg(p) AS predicted_bad_rate,
  bads / nullif(sum(p), 0) AS ratio_actual_to_predicted,
  (bads - sum(p)) / sqrt(nullif(sum(p * (1 - p)), 0)) AS z,
  CASE WHEN z IS NULL THEN 'n/a' WHEN abs(z) < 1.96 THEN 'green' WHEN abs(z) < 2.58 THEN 'amber' ELSE 'red' END
    AS traffic_light
FROM (SELECT *, unnest(['ttc', 'pit']) AS pd_type, unnest([pd, pd_pit]) AS p FROM champion_scores)
WHERE target_bad_24m IS NOT NULL
GROUP BY sample_role, pd_type
