-- uses: score_bands
SELECT
  band,
  max(rate) FILTER (sample_role = 'train') AS train,
  max(rate) FILTER (sample_role = 'test') AS test,
  max(rate) FILTER (sample_role = 'oot') AS oot,
  max(rate) FILTER (sample_role = 'covid_holdout') AS covid_holdout,
  max(rate) FILTER (sample_role = 'oot_recent') AS oot_recent,
  max(rate) FILTER (sample_role = 'monitor') AS monitor
FROM (SELECT *, round_even(10000 * bads / nullif(labeled, 0), 0) / 10000 AS rate FROM score_bands)
GROUP BY band
