-- The loans whose id occurs once, with their outcome and the champion's score.
-- uses: typed_loans, loan_outcomes, score_raw_originations
SELECT loan_outcomes.*, orig_quarter, orig_upb, score, pd_pit
FROM (FROM typed_loans QUALIFY count(*) OVER (PARTITION BY loan_id) = 1)
JOIN loan_outcomes USING (loan_id)
JOIN score_raw_originations USING (loan_id)
