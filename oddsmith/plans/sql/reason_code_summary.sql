-- uses: champion_points, banded_scores
WITH refused AS (
  SELECT row_id, count(*) OVER (PARTITION BY orig_year) AS declined FROM banded_scores WHERE band IN ('B01', 'B02')
),
reasons AS (
  SELECT
    orig_year, feature, declined, best - points AS shortfall,
    row_number() OVER (PARTITION BY row_id ORDER BY points - best, feature) AS place
  FROM champion_points
  JOIN refused USING (row_id)
  JOIN (SELECT feature, max(points) AS best FROM card_points WHERE card = 'champion' GROUP BY ALL) USING (feature)
  WHERE points < best
)
SELECT
  orig_year,
  feature,
  count(*) FILTER (place = 1) AS "first",
  count(*) AS cited,
  avg(shortfall) AS mean_shortfall,
  declined,
  "first" / declined AS first_share,
  cited / declined AS cited_share
FROM reasons
WHERE place <= 4
GROUP BY orig_year, feature, declined
