-- uses: dash_state
SELECT property_state, period, loans, labeled_loans, bad_rate, avg_score
FROM dash_state
WHERE period = '2005-2015' AND labeled_loans >= 300
ORDER BY bad_rate DESC, property_state
LIMIT 20
