-- uses: champion_points
SELECT
  loan_id,
  score,
  reasons[1].feature AS reason_1, reasons[1].shortfall AS shortfall_1,
  reasons[2].feature AS reason_2, reasons[2].shortfall AS shortfall_2,
  reasons[3].feature AS reason_3, reasons[3].shortfall AS shortfall_3,
  reasons[4].feature AS reason_4, reasons[4].shortfall AS shortfall_4
FROM (
  SELECT
    loan_id,
    score,
    list({feature: feature, shortfall: best - points} ORDER BY points - best, feature) FILTER (points < best) AS reasons
  FROM champion_points
  LEFT JOIN (SELECT feature, max(points) AS best FROM card_points WHERE card = 'champion' GROUP BY ALL) USING (feature)
  GROUP BY row_id, loan_id, score
)
