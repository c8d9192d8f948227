-- uses: champion_scores, validation_metrics, score_psi
SELECT
  s.orig_year,
  count(*) AS loans,
  count(target_bad_24m) AS labeled_loans,
  count(*) FILTER (target_bad_24m = 1) AS bads,
  avg(target_bad_24m) AS bad_rate,
  avg(target_bad_24m_raw) AS bad_rate_unadjusted,
  count(*) FILTER (any_forbearance) / count(*) AS pct_ever_forbearance,
  coalesce(max(caption), '5 Monitoring only') AS sample_group,
  gini,
  ks,
  auc,
  gini_credit_score_only,
  gini - gini_credit_score_only AS gini_lift_vs_credit_score,
  avg(score) AS avg_score,
  avg(credit_score) AS avg_credit_score,
  avg(pd) AS predicted_pd_ttc,
  avg(lookup_pd_pit) AS predicted_pd_pit,
  psi AS score_psi,
  status AS score_psi_status
FROM champion_scores AS s
JOIN score_psi AS p ON p.orig_year = s.orig_year
LEFT JOIN validation_metrics ON level = 'orig_year' AND segment = s.orig_year::VARCHAR
LEFT JOIN (
  VALUES
    ('train', '1 Development (2005-15)'),
    ('test', '1 Development (2005-15)'),
    ('oot', '2 Out-of-time (2016-19)'),
    ('covid_holdout', '3 COVID holdout (2020-21)'),
    ('oot_recent', '4 Recent out-of-time (2022+)')
) AS captions (sample_role, caption) USING (sample_role)
GROUP BY s.orig_year, gini, ks, auc, gini_credit_score_only, psi, status
