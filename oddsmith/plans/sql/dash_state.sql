-- uses: champion_scores
SELECT
  property_state,
  ['2005-2015', '2016-2019', '2020-2021', '2022-2026'][1 + len([y FOR y IN [2015, 2019, 2021] IF y < orig_year])]
    AS period,
  count(*) AS loans,
  count(target_bad_24m) AS labeled_loans,
  count(*) FILTER (target_bad_24m = 1) AS bads,
  bads / nullif(labeled_loans, 0) AS bad_rate,
  avg(score) AS avg_score,
  avg(lookup_pd_pit) AS avg_predicted_pd_pit
FROM champion_scores
WHERE property_state IS NOT NULL
GROUP BY 1, 2
