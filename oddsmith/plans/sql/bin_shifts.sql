-- The champion's score bands and bins in every vintage and in every quarter, beside the training role.
-- uses: banded_scores
WITH members AS (
  SELECT orig_year, orig_quarter, sample_role, cell.key AS feature, cell.value AS bin
  FROM (SELECT *, unnest(list_append(map_entries(bins), {key: 'score', value: band})) AS cell FROM banded_scores)
),
periods AS (
  SELECT 'vintage' AS level, * REPLACE (0 AS orig_quarter) FROM members
  UNION ALL
  SELECT 'quarter', * FROM members
),
baseline AS (SELECT feature, bin, count(*) AS n FROM members WHERE sample_role = 'train' GROUP BY ALL),
cells AS (
  SELECT level, orig_year, orig_quarter, feature, bin, sum(e)::BIGINT AS train_loans, sum(a)::BIGINT AS loans
  FROM (
    SELECT level, orig_year, orig_quarter, feature, bin, 0 AS e, 1 AS a FROM periods
    UNION ALL
    SELECT level, orig_year, orig_quarter, feature, bin, n, 0
    FROM (SELECT DISTINCT level, orig_year, orig_quarter, feature FROM periods)
    JOIN baseline USING (feature)
  )
  GROUP BY ALL
),
shares AS (
  SELECT *, train_loans / nullif(sum(train_loans) OVER w, 0) AS train_share, loans / sum(loans) OVER w AS share
  FROM cells
  WINDOW w AS (PARTITION BY level, orig_year, orig_quarter, feature)
)
SELECT * EXCLUDE (e, a), (a - e) * ln(a / e) AS contribution
FROM (SELECT *, greatest(train_share, 1e-4) AS e, greatest(share, 1e-4) AS a FROM shares)
