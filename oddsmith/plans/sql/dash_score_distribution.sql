-- uses: champion_scores
SELECT
  sample_role,
  10 * floor(score / 10)::BIGINT AS score_bucket,
  count(*) AS loans,
  count(*) FILTER (target_bad_24m = 1) AS bads,
  bads / nullif(count(target_bad_24m), 0) AS bad_rate
FROM champion_scores
GROUP BY 1, 2
