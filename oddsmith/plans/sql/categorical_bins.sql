-- uses: feature_values
WITH levels AS (
  SELECT
    feature,
    level,
    count(*) AS n,
    sum(target_bad_24m)::BIGINT AS bads,
    sum(count(*)) OVER (PARTITION BY feature) AS everyone,
    level <> 'MISSING' AND 50 * n < everyone AS rare
  FROM feature_values
  WHERE in_sample AND level IS NOT NULL
  GROUP BY feature, level
)
SELECT
  feature,
  level,
  CASE
    WHEN NOT rare THEN level
    WHEN 50 * sum(if(rare, n, 0)) OVER (PARTITION BY feature) >= everyone THEN 'OTHER'
    ELSE first_value(level) OVER (PARTITION BY feature ORDER BY n DESC, level)
  END AS bin,
  n,
  bads
FROM levels
