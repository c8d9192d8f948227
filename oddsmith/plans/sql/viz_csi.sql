-- uses: feature_csi
SELECT
  coalesce(display_name, feature) AS feature,
  orig_year,
  printf('''%02d', orig_year % 100) AS year,
  csi,
  upper(status[1]) || status[2:] AS status
FROM feature_csi
JOIN feature_bins USING (feature)
