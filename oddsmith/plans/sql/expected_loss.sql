-- uses: single_loans, typed_performance
WITH losses AS (
  SELECT *, coalesce(-actual_loss, 0)::DOUBLE AS loss, sample_role = 'train' AND target_bad_24m = 1 AS teaches
  FROM single_loans
  LEFT JOIN (
    SELECT loan_id, first(actual_loss ORDER BY period_month DESC, actual_loss) AS actual_loss
    FROM typed_performance
    WHERE actual_loss IS NOT NULL AND period_month IS NOT NULL
    GROUP BY loan_id
  ) USING (loan_id)
  WHERE orig_upb > 0
)
SELECT
  orig_year,
  count(*) AS loans,
  sum(orig_upb::DOUBLE) AS exposure,
  severity,
  severity * sum(orig_upb * pd_pit) AS expected_loss,
  severity * coalesce(sum(orig_upb * pd_pit) FILTER (target_bad_24m IS NOT NULL), 0) AS labeled_expected_loss,
  coalesce(sum(loss) FILTER (target_bad_24m = 1), 0) AS realized_loss
FROM (SELECT *, (SELECT sum(loss) / sum(orig_upb::DOUBLE) FROM losses WHERE teaches) AS severity FROM losses)
GROUP BY orig_year, severity
