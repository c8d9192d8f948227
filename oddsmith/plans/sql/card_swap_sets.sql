-- uses: card_scores
WITH cuts AS (
  SELECT
    card,
    unnest(range(1, 10)) AS decile,
    round(unnest(quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])), 1) AS cut
  FROM card_scores
  WHERE sample_role = 'train'
  GROUP BY card
),
decisions AS (
  SELECT
    sample_role,
    decile,
    target_bad_24m AS target,
    max(cut) FILTER (card = 'champion') AS champion_cut,
    max(cut) FILTER (card = 'challenger') AS challenger_cut,
    CASE string_agg(card, ' and ' ORDER BY card) FILTER (score > cut)
      WHEN 'challenger and champion' THEN 'both_approve'
      WHEN 'challenger' THEN 'swap_in'
      WHEN 'champion' THEN 'swap_out'
      ELSE 'both_decline'
    END AS decided,
    unnest(['both_approve', 'both_decline', 'swap_in', 'swap_out']) AS swap_set
  FROM card_scores
  JOIN cuts USING (card)
  GROUP BY row_id, sample_role, decile, target
)
SELECT
  sample_role,
  decile,
  swap_set,
  champion_cut,
  challenger_cut,
  count(*) FILTER (decided = swap_set) AS loans,
  count(target) FILTER (decided = swap_set) AS labeled,
  count(*) FILTER (decided = swap_set AND target = 1) AS bads,
  avg(target) FILTER (decided = swap_set) AS bad_rate,
  loans / count(*) AS share_of_role
FROM decisions
GROUP BY sample_role, decile, swap_set, champion_cut, challenger_cut
