-- uses: banded_scores
SELECT
  sample_role,
  band,
  count(*) AS loans,
  count(*) FILTER (target_bad_24m = 1) AS bads,
  count(target_bad_24m) AS labeled,
  avg(pd) AS mean_pd,
  min(score) AS min_score,
  max(score) AS max_score,
  avg(target_bad_24m) AS bad_rate,
  count(*) / sum(count(*)) OVER (PARTITION BY sample_role) AS pct_of_role,
  score_range
FROM banded_scores
GROUP BY sample_role, band, score_range
