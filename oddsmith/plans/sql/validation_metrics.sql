-- uses: segment_ranking, champion_scores
SELECT
  level, segment, card.n, card.bads,
  card.bads / card.n AS bad_rate,
  mean_pd, card.auc, card.gini, card.ks,
  bureau.gini AS gini_credit_score_only
FROM (
  SELECT 'sample_role' AS level, sample_role AS segment, avg(pd) AS mean_pd
  FROM champion_scores WHERE target_bad_24m IS NOT NULL GROUP BY sample_role
  UNION ALL
  SELECT 'orig_year', orig_year::VARCHAR, avg(pd)
  FROM champion_scores WHERE target_bad_24m IS NOT NULL GROUP BY orig_year
)
JOIN (FROM segment_ranking WHERE model = 'card') AS card USING (level, segment)
LEFT JOIN (FROM segment_ranking WHERE model = 'bureau') AS bureau USING (level, segment)
