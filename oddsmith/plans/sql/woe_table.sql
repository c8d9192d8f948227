-- uses: loan_bins
SELECT
  feature, bin, n, bads, goods, pct_pop,
  bads / n AS bad_rate,
  if(n < 500, 0, ln(pg / pb)) AS woe,
  abs((pg - pb) * woe) AS iv
FROM (
  SELECT
    *,
    n / sum(n) OVER all_bins AS pct_pop,
    (2 * goods + 1) / (2 * sum(goods) OVER all_bins + count(*) OVER all_bins) AS pg,
    (2 * bads + 1) / (2 * sum(bads) OVER all_bins + count(*) OVER all_bins) AS pb
  FROM (
    SELECT feature, bin, count(*) AS n, sum(target_bad_24m)::BIGINT AS bads, n - bads AS goods
    FROM loan_bins
    WHERE in_sample
    GROUP BY feature, bin
  )
  WINDOW all_bins AS (PARTITION BY feature)
)
