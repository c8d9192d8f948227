-- uses: dash_score_bands
SELECT sample_label[3:] AS sample, band, score_range, loans, pct_of_role, bad_rate
FROM dash_score_bands
WHERE bad_rate IS NOT NULL
