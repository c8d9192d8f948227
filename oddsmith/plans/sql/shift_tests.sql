-- Pearson's test of each period against the training role. 2.326... is the 99th percentile of the normal law.
-- uses: bin_shifts
SELECT
  level,
  orig_year,
  orig_quarter,
  feature,
  sum(loans)::BIGINT AS loans,
  sum(contribution) AS stability_index,
  CASE
    WHEN stability_index < 0.10 THEN 'stable' WHEN stability_index < 0.25 THEN 'monitor' ELSE 'significant shift'
  END AS status,
  first(bin ORDER BY round(contribution, 12) DESC, bin) AS top_bin,
  sum((loans - due) ** 2 / due + (train_loans - train_due) ** 2 / nullif(train_due, 0)) AS chi_square,
  freedom * (1 - 2 / (9 * freedom) + 2.3263478740408408 * sqrt(2 / (9 * freedom))) ** 3 AS chi_square_limit,
  chi_square > chi_square_limit AS beyond_chance
FROM (
  SELECT
    *,
    (loans + train_loans) * sum(loans) OVER w / sum(loans + train_loans) OVER w AS due,
    (loans + train_loans) * sum(train_loans) OVER w / sum(loans + train_loans) OVER w AS train_due,
    nullif(count(*) OVER w - 1, 0) AS freedom
  FROM bin_shifts
  WINDOW w AS (PARTITION BY level, orig_year, orig_quarter, feature)
)
GROUP BY level, orig_year, orig_quarter, feature, freedom
