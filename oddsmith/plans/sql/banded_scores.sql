-- uses: champion_scores, band_limits
SELECT champion_scores.*, band, score_range
FROM champion_scores
JOIN band_limits ON score > coalesce(lower_cut, '-inf') AND score <= coalesce(upper_cut, 'inf')
