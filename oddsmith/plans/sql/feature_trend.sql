-- uses: feature_values
WITH ranks AS (
  SELECT
    feature,
    rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS place,
    target_bad_24m
  FROM feature_values
  WHERE in_sample AND value IS NOT NULL
)
SELECT
  feature,
  count(place) AS n,
  nullif(corr(place, target_bad_24m), 'nan') AS spearman,
  if(spearman < 0, 'decreasing', 'increasing') AS trend
FROM feature_bins
LEFT JOIN ranks USING (feature)
WHERE kind = 'numeric'
GROUP BY feature
