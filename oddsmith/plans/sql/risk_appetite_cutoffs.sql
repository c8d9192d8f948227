-- A rate lies outside Wilson's interval exactly if its score test rejects it. 1.644... is that test's 95% limit.
-- uses: champion_scores, cutoff_strategy
WITH appetites AS (
  SELECT appetite, 1.6448536269514722 * sqrt(appetite * (1 - appetite)) AS margin
  FROM unnest([0.01, 0.02, 0.03, 0.05]::DOUBLE[]) AS listed (appetite)
),
policies AS (
  SELECT
    *,
    (
      SELECT min(cutoff)
      FROM cutoff_strategy
      WHERE sample_role = 'oot'
        AND cutoff IN (SELECT score FROM champion_scores WHERE sample_role = 'oot')
        AND (appetite - bad_rate) * sqrt(approved_labeled) >= margin
    ) AS cutoff
  FROM appetites
)
SELECT
  appetite,
  cutoff,
  orig_year,
  count(*) FILTER (score >= cutoff) AS approved,
  approved / count(*) AS approval_rate,
  count(target) FILTER (score >= cutoff) AS approved_labeled,
  count(*) FILTER (score >= cutoff AND target = 1) AS approved_bads,
  avg(target) FILTER (score >= cutoff) AS bad_rate,
  (bad_rate - appetite) * sqrt(approved_labeled) > margin AS breached
FROM (
  SELECT orig_year, score, target_bad_24m AS target, unnest((SELECT list(policies) FROM policies), recursive := true)
  FROM champion_scores
)
GROUP BY appetite, margin, cutoff, orig_year
