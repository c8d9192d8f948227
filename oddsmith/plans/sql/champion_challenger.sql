-- uses: segment_ranking
SELECT
  segment AS sample_role, model, n, bads, auc, gini, ks,
  gini - max(gini) FILTER (model = 'champion') OVER (PARTITION BY segment) AS gini_vs_champion
FROM segment_ranking
WHERE level = 'common'
