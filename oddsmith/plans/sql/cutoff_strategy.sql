-- uses: champion_scores
SELECT
  sample_role,
  cutoff,
  count(*) FILTER (passes) AS approved,
  approved / count(*) AS approval_rate,
  count(target) FILTER (passes) AS approved_labeled,
  count(*) FILTER (passes AND target = 1) AS approved_bads,
  avg(target) FILTER (passes) AS bad_rate,
  avg(pd_pit) FILTER (passes) AS predicted_bad_rate,
  avg((NOT passes)::INT) FILTER (target = 1) AS bads_declined_share,
  avg((NOT passes)::INT) FILTER (target = 0) AS goods_declined_share
FROM (
  SELECT *, score >= cutoff AS passes
  FROM (
    SELECT
      sample_role, score, pd_pit, target_bad_24m AS target,
      unnest((SELECT list(DISTINCT score) FROM champion_scores)) AS cutoff
    FROM champion_scores
  )
)
GROUP BY sample_role, cutoff
