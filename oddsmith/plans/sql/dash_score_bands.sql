-- uses: score_bands, calibration_bands
SELECT
  sample_role,
  coalesce(caption, '6 Monitoring') AS sample_label,
  band, score_range, score_bands.loans, pct_of_role, score_bands.bads, bad_rate,
  mean_pd AS predicted_pd_ttc,
  predicted_pd_pit,
  z AS calibration_z,
  traffic_light
FROM score_bands
LEFT JOIN calibration_bands USING (sample_role, band)
LEFT JOIN (
  VALUES
    ('train', '1 Train'),
    ('test', '2 Test'),
    ('oot', '3 Out-of-time 2016-19'),
    ('covid_holdout', '4 COVID 2020-21'),
    ('oot_recent', '5 Recent 2022+')
) AS captions (sample_role, caption) USING (sample_role)
