-- The population stability index of every vintage, quarter of a vintage and state within a vintage.
-- uses: banded_scores, score_deciles
WITH members AS (
  SELECT orig_year, band, unnest([
    {level: 'vintage', part: ''},
    {level: 'quarter', part: orig_quarter::VARCHAR},
    {level: 'state', part: property_state}
  ], recursive := true)
  FROM banded_scores
),
baseline AS (SELECT band, coalesce(train_loans / nullif(sum(train_loans) OVER (), 0), 0) AS share FROM score_deciles),
shares AS (
  SELECT level, orig_year, part, greatest(share, 1e-4) AS e, greatest(coalesce(counts[band], 0) / loans, 1e-4) AS a
  FROM (
    SELECT *, unnest((SELECT list(baseline) FROM baseline), recursive := true)
    FROM (SELECT level, orig_year, part, count(*) AS loans, histogram(band) AS counts FROM members GROUP BY ALL)
  )
)
SELECT
  level,
  orig_year,
  part,
  sum((a - e) * ln(a / e)) AS psi,
  CASE WHEN psi < 0.10 THEN 'stable' WHEN psi < 0.25 THEN 'monitor' ELSE 'significant shift' END AS status
FROM shares
GROUP BY level, orig_year, part
