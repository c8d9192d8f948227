-- uses: dash_scorecard
SELECT
  feature,
  coalesce(display_name, feature) AS display_name,
  bin, points, pct_pop, bad_rate, feature_iv,
  1 + (SELECT count(DISTINCT other.feature_iv) FROM dash_scorecard AS other WHERE other.feature_iv > here.feature_iv)
    AS feature_rank
FROM dash_scorecard AS here
JOIN feature_bins USING (feature)
