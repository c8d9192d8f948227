-- uses: calibration_bands
SELECT
  band,
  max(traffic_light) FILTER (sample_role = 'oot') AS oot,
  max(traffic_light) FILTER (sample_role = 'covid_holdout') AS covid_holdout,
  max(traffic_light) FILTER (sample_role = 'oot_recent') AS oot_recent
FROM calibration_bands
GROUP BY band
