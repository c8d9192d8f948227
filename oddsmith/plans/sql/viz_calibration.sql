-- uses: dash_score_bands
SELECT
  sample_label[3:] AS sample,
  band,
  upper(traffic_light[1]) || traffic_light[2:] AS traffic_light,
  bad_rate,
  predicted_pd_pit
FROM dash_score_bands
WHERE traffic_light IS NOT NULL
