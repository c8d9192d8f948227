-- uses: champion_scores, segment_drift
SELECT s.orig_year, orig_quarter, count(*) AS loans, avg(score) AS avg_score, psi, status
FROM champion_scores AS s
JOIN segment_drift AS d ON d.level = 'quarter' AND d.orig_year = s.orig_year AND d.part = orig_quarter::VARCHAR
GROUP BY ALL
