-- One row per rule and checked item: a loan row, a monthly record or an id of the panel.
-- uses: typed_loans, typed_performance
FROM (
  UNPIVOT (
    SELECT
      loan_id,
      loan_id IS NULL OR row_number() OVER (PARTITION BY loan_id) > 1 AS L01,
      NOT EXISTS (FROM typed_performance AS p WHERE p.loan_id = l.loan_id) AS L02,
      credit_score IS NULL AS L03,
      orig_dti IS NULL AS L04,
      orig_dti > 65 AS L05,
      orig_cltv < orig_ltv AS L06,
      (orig_interest_rate > 0 AND orig_interest_rate <= 15) IS FALSE AS L07,
      first_payment_date IS NULL AS L08,
      (maturity_date < first_payment_date) IS TRUE AS L09
    FROM typed_loans AS l
  ) ON COLUMNS(* EXCLUDE loan_id) INTO NAME rule_id VALUE fails
)
UNION ALL
FROM (
  UNPIVOT (
    SELECT
      loan_id,
      row_number() OVER (PARTITION BY loan_id, period_month) = 2 AS P01,
      (dq_status_raw = 'XX') IS TRUE AS P03,
      (dq_months IS NULL AND dq_status_raw NOT IN ('RA', 'XX')) IS TRUE AS P04,
      (loan_age < 0) IS TRUE AS P05
    FROM typed_performance
  ) ON COLUMNS(* EXCLUDE loan_id) INTO NAME rule_id VALUE fails
)
UNION ALL
SELECT loan_id, 'P02', NOT EXISTS (FROM typed_loans AS l WHERE l.loan_id = p.loan_id)
FROM (SELECT DISTINCT loan_id FROM typed_performance) AS p
