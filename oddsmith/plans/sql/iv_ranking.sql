-- uses: woe_table, feature_trend
SELECT
  feature, type, n_bins, iv, trend,
  CASE
    WHEN iv < 0.02 THEN 'unpredictive' WHEN iv < 0.1 THEN 'weak' WHEN iv < 0.3 THEN 'medium'
    WHEN iv < 0.5 THEN 'strong' ELSE 'very strong'
  END AS strength,
  row_number() OVER (ORDER BY iv DESC, feature) AS iv_rank
FROM (
  SELECT feature, kind AS type, count(bin) AS n_bins, round(coalesce(sum(iv), 0), 4) AS iv
  FROM feature_bins
  LEFT JOIN woe_table USING (feature)
  GROUP BY feature, kind
)
LEFT JOIN feature_trend USING (feature)
