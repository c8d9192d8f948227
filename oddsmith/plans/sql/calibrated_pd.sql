-- uses: champion_scores
SELECT loan_id, orig_year, sample_role, score, pd, pd_pit FROM champion_scores
