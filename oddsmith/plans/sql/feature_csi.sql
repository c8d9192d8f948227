-- uses: loan_bins, card_features
WITH years AS (SELECT orig_year, count(*) AS year_rows FROM model_loans GROUP BY orig_year),
cells AS (
  SELECT feature, bin, orig_year, count(*) AS n, count(*) FILTER (sample_role = 'train') AS train_rows
  FROM loan_bins
  WHERE feature IN (SELECT feature FROM card_features WHERE card = 'champion')
  GROUP BY ALL
),
grid AS (
  SELECT feature, bin, sum(train_rows) AS bin_rows, unnest((SELECT list(orig_year) FROM years)) AS orig_year
  FROM cells
  GROUP BY feature, bin
),
shares AS (
  SELECT
    feature,
    orig_year,
    greatest(bin_rows / (SELECT nullif(count(*), 0) FROM model_loans WHERE sample_role = 'train'), 1e-4) AS e,
    greatest(coalesce(n, 0) / year_rows, 1e-4) AS a
  FROM grid
  JOIN years USING (orig_year)
  LEFT JOIN cells USING (feature, bin, orig_year)
)
SELECT
  feature,
  orig_year,
  sum((a - e) * ln(a / e)) AS csi,
  CASE WHEN csi < 0.10 THEN 'stable' WHEN csi < 0.25 THEN 'monitor' ELSE 'significant shift' END AS status
FROM shares
GROUP BY feature, orig_year
