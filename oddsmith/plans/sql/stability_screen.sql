-- uses: book, loan_bins
WITH years AS (SELECT orig_year, count(*) AS year_rows FROM book WHERE in_sample GROUP BY orig_year),
cells AS (SELECT feature, bin, orig_year, count(*) AS n FROM loan_bins WHERE in_sample GROUP BY ALL),
grid AS (
  SELECT feature, bin, sum(n) AS bin_rows, unnest((SELECT list(orig_year) FROM years)) AS orig_year
  FROM cells
  GROUP BY feature, bin
),
shares AS (
  SELECT
    feature,
    orig_year,
    greatest(bin_rows / (SELECT sum(year_rows) FROM years), 1e-4) AS e,
    greatest(coalesce(n, 0) / year_rows, 1e-4) AS a
  FROM grid
  JOIN years USING (orig_year)
  LEFT JOIN cells USING (feature, bin, orig_year)
)
SELECT feature, count(csi) AS years, round(median(csi), 3) AS median_yearly_csi, median_yearly_csi <= 1 AS stable
FROM feature_bins
LEFT JOIN (SELECT feature, sum((a - e) * ln(a / e)) AS csi FROM shares GROUP BY feature, orig_year) USING (feature)
GROUP BY feature
