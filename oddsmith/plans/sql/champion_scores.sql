-- uses: card_scores
FROM card_scores WHERE card = 'champion'
