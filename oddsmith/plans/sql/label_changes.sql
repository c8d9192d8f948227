-- Every loan labelled from scratch on the old and on the merged panel, where the two differ.
-- uses: loan_outcomes, merged_performance
WITH defaults AS (
  SELECT loan_id, min(loan_age) AS age
  FROM merged_performance
  WHERE loan_age BETWEEN 0 AND 24 AND (
    is_reo OR zero_balance_code IN ('02', '03', '09', '15')
    OR dq_months >= 3 AND borrower_assistance_code IS DISTINCT FROM 'F' AND dq_due_to_disaster IS DISTINCT FROM 'Y'
  )
  GROUP BY loan_id
),
both_labels AS (
  SELECT
    loan_id,
    orig_year,
    target_bad_24m AS old_target,
    if(complete, (age IS NOT NULL)::BIGINT, NULL) AS new_target,
    sample_role AS old_role,
    CASE
      WHEN complete IS NOT TRUE THEN 'monitor'
      WHEN orig_year >= 2022 THEN 'oot_recent'
      WHEN orig_year >= 2020 THEN 'covid_holdout'
      WHEN orig_year >= 2016 THEN 'oot'
      ELSE if(('0x' || md5(loan_id)[:8])::BIGINT % 10 < 7, 'train', 'test')
    END AS new_role,
    months_to_default AS old_months_to_default,
    age AS new_months_to_default
  FROM (
    SELECT
      *,
      date_diff('month', first_payment_date, (SELECT max(period_month) FROM merged_performance)) >= 23 AS complete
    FROM loan_outcomes
  )
  LEFT JOIN defaults USING (loan_id)
)
SELECT
  *,
  CASE
    WHEN old_target IS NULL AND new_target IS NOT NULL THEN 'matured'
    WHEN old_target = 0 AND new_target = 1 THEN 'to_bad'
    WHEN old_target = 1 AND new_target = 0 THEN 'to_good'
    ELSE 'timing'
  END AS change
FROM both_labels
WHERE old_target IS DISTINCT FROM new_target
  OR old_role <> new_role
  OR old_months_to_default IS DISTINCT FROM new_months_to_default
