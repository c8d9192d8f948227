-- AUC and KS by comparing every two scores, for each score and segment that some report needs.
-- uses: card_scores, champion_scores
WITH members AS (
  SELECT target_bad_24m, unnest([
    {level: 'sample_role', segment: sample_role, model: 'card', score: score},
    {level: 'sample_role', segment: sample_role, model: 'bureau', score: credit_score},
    {level: 'orig_year', segment: orig_year::VARCHAR, model: 'card', score: score},
    {level: 'orig_year', segment: orig_year::VARCHAR, model: 'bureau', score: credit_score},
    {level: 'state', segment: orig_year || ' ' || property_state, model: 'card', score: score}
  ], recursive := true)
  FROM champion_scores
  UNION ALL
  SELECT target_bad_24m, 'common', sample_role, unnest([
    {model: card, score: score},
    {model: 'credit_score', score: if(card = 'champion', credit_score, NULL)},
    {model: 'vantage_score4', score: if(card = 'champion', vantage_score4, NULL)}
  ], recursive := true)
  FROM card_scores
  WHERE credit_score IS NOT NULL AND vantage_score4 IS NOT NULL
),
cells AS (
  SELECT level, segment, model, score, sum(target_bad_24m) AS bads, sum(1 - target_bad_24m) AS goods
  FROM members
  WHERE target_bad_24m IS NOT NULL AND score IS NOT NULL
  GROUP BY ALL
),
thresholds AS (
  SELECT
    level,
    segment,
    model,
    sum(other.bads) AS all_bads,
    sum(other.goods) AS all_goods,
    sum(here.bads * other.goods * (sign(other.score - here.score) + 1)) / 2 AS pairs_won,
    sum(other.bads) FILTER (other.score <= here.score) AS bads_so_far,
    sum(other.goods) FILTER (other.score <= here.score) AS goods_so_far
  FROM cells AS here
  JOIN cells AS other USING (level, segment, model)
  GROUP BY level, segment, model, here.score
)
SELECT
  level,
  segment,
  model,
  (all_bads + all_goods)::BIGINT AS n,
  all_bads::BIGINT AS bads,
  sum(pairs_won) / (all_bads * all_goods) AS auc,
  2 * auc - 1 AS gini,
  max(abs(bads_so_far / all_bads - goods_so_far / all_goods)) AS ks
FROM thresholds
WHERE all_bads > 0 AND all_goods > 0
GROUP BY level, segment, model, all_bads, all_goods
