-- uses: dash_scorecard
SELECT
  feature,
  coalesce(display_name, feature) AS display_name,
  max(points) - min(points) AS points_range,
  min(points) AS min_points,
  max(points) AS max_points,
  feature_iv
FROM dash_scorecard
JOIN feature_bins USING (feature)
GROUP BY ALL
