-- The bands between the distinct deciles of the champion's training scores.
-- uses: champion_scores
SELECT
  printf('B%02d', row_number() OVER ascending) AS band,
  lag(upper_cut) OVER ascending AS lower_cut,
  upper_cut,
  coalesce((trunc(lower_cut)::BIGINT + 1)::VARCHAR, 'min') || '-' || coalesce(trunc(upper_cut)::BIGINT::VARCHAR, 'max')
    AS score_range
FROM (
  SELECT round(unnest(quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])), 1) AS upper_cut
  FROM champion_scores
  WHERE sample_role = 'train'
  UNION
  SELECT NULL
)
WINDOW ascending AS (ORDER BY upper_cut NULLS LAST)
