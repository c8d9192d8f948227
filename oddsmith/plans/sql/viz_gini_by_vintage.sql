-- uses: dash_vintage
SELECT
  orig_year,
  unnest(['Scorecard', 'Credit score alone']) AS model,
  unnest([v.gini, gini_credit_score_only]) AS gini,
  sample_group[3:] AS sample_group
FROM dash_vintage AS v
WHERE v.gini IS NOT NULL
