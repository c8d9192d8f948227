-- uses: viz_target_story, viz_gini_by_vintage, viz_score_psi, viz_rank_ordering, viz_calibration, viz_csi
SELECT 'target_story' AS chart, series, orig_year::VARCHAR AS x, bad_rate AS value, NULL::VARCHAR AS note
FROM viz_target_story
UNION ALL SELECT 'gini_by_vintage', model, orig_year::VARCHAR, gini, sample_group FROM viz_gini_by_vintage
UNION ALL SELECT 'score_psi', sample_group, orig_year::VARCHAR, score_psi, status FROM viz_score_psi
UNION ALL SELECT 'rank_ordering', sample, band, bad_rate, score_range FROM viz_rank_ordering
UNION ALL SELECT 'calibration', sample, band, predicted_pd_pit, traffic_light FROM viz_calibration
UNION ALL SELECT 'csi', feature, year, csi, status FROM viz_csi
