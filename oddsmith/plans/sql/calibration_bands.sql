-- uses: banded_scores
SELECT
  sample_role,
  band,
  count(*) AS loans,
  sum(target_bad_24m)::BIGINT AS bads,
  avg(target_bad_24m) AS actual_bad_rate,
  avg(pd_pit) AS predicted_pd_pit,
  avg(pd) AS predicted_pd_ttc,
  (bads - sum(pd_pit)) / sqrt(nullif(sum(pd_pit * (1 - pd_pit)), 0)) AS z,
  CASE WHEN z IS NULL THEN 'n/a' WHEN abs(z) < 1.96 THEN 'green' WHEN abs(z) < 2.58 THEN 'amber' ELSE 'red' END
    AS traffic_light
FROM banded_scores
WHERE target_bad_24m IS NOT NULL AND sample_role IN ('oot', 'covid_holdout', 'oot_recent')
GROUP BY sample_role, band
