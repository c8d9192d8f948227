-- uses: dash_vintage, dash_score_bands, dash_score_distribution, dash_csi, dash_scorecard, dash_state
FROM (
  VALUES
    ('dash_vintage', (SELECT count(*) FROM dash_vintage)),
    ('dash_score_bands', (SELECT count(*) FROM dash_score_bands)),
    ('dash_score_distribution', (SELECT count(*) FROM dash_score_distribution)),
    ('dash_csi', (SELECT count(*) FROM dash_csi)),
    ('dash_scorecard', (SELECT count(*) FROM dash_scorecard)),
    ('dash_state', (SELECT count(*) FROM dash_state))
) AS sizes (table_name, row_count)
