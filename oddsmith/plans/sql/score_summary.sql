-- uses: champion_scores
SELECT count(*) AS loans, min(score) AS min_score, max(score) AS max_score, trunc(median(score))::BIGINT AS median_score
FROM champion_scores
