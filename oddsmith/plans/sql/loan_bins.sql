-- One row per loan and candidate, with its stored bin.
-- uses: feature_values, bin_rules
SELECT
  feature_values.*,
  CASE
    WHEN kind = 'categorical' THEN coalesce(level_bins[level], fallback)
    WHEN value IS NULL THEN 'MISSING'
    ELSE intervals[len([edge FOR edge IN edges IF edge < value]) + 1]
  END AS bin
FROM feature_values
JOIN bin_rules USING (feature)
