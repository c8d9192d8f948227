-- uses: single_loans, month_flags
WITH endings AS (
  SELECT
    loan_id,
    loan_age,
    CASE
      WHEN late AND NOT excused OR is_reo OR credit_exit THEN 1
      WHEN zero_balance_code IS NOT NULL THEN 2
    END AS cause
  FROM month_flags
  WHERE loan_age >= 0
  QUALIFY row_number() OVER (
    PARTITION BY loan_id ORDER BY cause IS NULL, if(cause IS NULL, -loan_age, loan_age), cause
  ) = 1
),
banded AS (
  SELECT loan_id, printf('B%02d', 1 + len(list_distinct([cut FOR cut IN coalesce(cuts, []) IF cut < score]))) AS band
  FROM (
    SELECT *, (
      SELECT [round(cut, 1) FOR cut IN quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])]
      FROM single_loans
      WHERE sample_role = 'train'
    ) AS cuts
    FROM single_loans
  )
),
by_age AS (
  SELECT
    band,
    loan_age,
    (sum(count(*)) OVER (PARTITION BY band ORDER BY loan_age DESC))::BIGINT AS at_risk,
    count(*) FILTER (cause = 1) AS defaults,
    count(*) FILTER (cause = 2) AS exits,
    count(*) FILTER (cause IS NULL) AS censored
  FROM banded
  JOIN endings USING (loan_id)
  GROUP BY band, loan_age
)
SELECT
  * EXCLUDE (staying, surviving),
  surviving * staying AS survival,
  sum(surviving * defaults / at_risk) OVER so_far AS cumulative_pd,
  sum(surviving * exits / at_risk) OVER so_far AS cumulative_exit
FROM (
  SELECT
    *,
    1 - (defaults + exits) / at_risk AS staying,
    coalesce(product(staying) OVER earlier, 1) AS surviving
  FROM by_age
  WINDOW earlier AS (PARTITION BY band ORDER BY loan_age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WINDOW so_far AS (PARTITION BY band ORDER BY loan_age)
