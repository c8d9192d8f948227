-- uses: champion_points
SELECT
  orig_year,
  feature,
  count(*) AS loans,
  avg(points) AS mean_points,
  train_mean_points,
  mean_points - train_mean_points AS points_shift,
  avg(score) - train_mean_score AS score_shift
FROM champion_points
LEFT JOIN (
  SELECT feature, avg(points) AS train_mean_points, avg(score) AS train_mean_score
  FROM champion_points
  WHERE sample_role = 'train'
  GROUP BY feature
) USING (feature)
GROUP BY orig_year, feature, train_mean_points, train_mean_score
