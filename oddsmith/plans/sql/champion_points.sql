-- One row per loan of the modelling book and feature of the champion.
-- uses: champion_scores
SELECT row_id, loan_id, orig_year, sample_role, score, entry.key AS feature, entry.value AS points
FROM (SELECT * EXCLUDE points, unnest(map_entries(points)) AS entry FROM champion_scores)
