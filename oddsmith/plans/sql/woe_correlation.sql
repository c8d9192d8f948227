-- uses: loan_weights
WITH measured AS (
  SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    if(min(a.woe) < max(a.woe) AND min(b.woe) < max(b.woe), abs(corr(a.woe, b.woe)), NULL) AS abs_r
  FROM loan_weights AS a
  JOIN loan_weights AS b ON a.row_id = b.row_id AND a.feature < b.feature
  WHERE a.in_sample
  GROUP BY a.feature, b.feature
)
SELECT feature_a, feature_b, abs_r
FROM (
  SELECT a.feature AS feature_a, b.feature AS feature_b
  FROM feature_bins AS a
  JOIN feature_bins AS b ON a.feature < b.feature
)
LEFT JOIN measured USING (feature_a, feature_b)
