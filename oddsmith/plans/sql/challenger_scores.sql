-- uses: card_scores
SELECT loan_id, sample_role, score, pd, pd_pit FROM card_scores WHERE card = 'challenger'
