-- uses: champion_scores, segment_ranking, segment_drift
SELECT
  property_state, s.orig_year, loans, labeled, s.bads, gini, ks, z,
  CASE WHEN z IS NULL THEN 'n/a' WHEN abs(z) < 1.96 THEN 'green' WHEN abs(z) < 2.58 THEN 'amber' ELSE 'red' END
    AS traffic_light,
  psi,
  status
FROM (
  SELECT
    property_state,
    orig_year,
    count(*) AS loans,
    count(target_bad_24m) AS labeled,
    count(*) FILTER (target_bad_24m = 1) AS bads,
    sum(target_bad_24m - pd_pit) / sqrt(nullif(sum(pd_pit * (1 - pd_pit)) FILTER (target_bad_24m IS NOT NULL), 0)) AS z
  FROM champion_scores
  GROUP BY property_state, orig_year
) AS s
JOIN segment_drift AS d ON d.level = 'state' AND d.orig_year = s.orig_year AND d.part = property_state
LEFT JOIN segment_ranking AS r ON r.level = 'state' AND r.segment = s.orig_year || ' ' || property_state
