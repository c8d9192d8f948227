-- uses: feature_values
WITH sample AS (FROM feature_values WHERE in_sample AND value IS NOT NULL),
quantiles AS (
  SELECT
    feature,
    (len(sorted) - 1) * i // 20 + 1 AS place,
    sorted[place] + coalesce(sorted[place + 1] - sorted[place], 0) * ((len(sorted) - 1) * i % 20) / 20 AS edge
  FROM (
    SELECT *, unnest(range(1, 20)) AS i
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM sample GROUP BY feature)
  )
),
counted AS (
  SELECT
    feature,
    coalesce(list_min([edge FOR edge IN edges IF edge >= value]), 'inf') AS edge,
    count(*) AS n,
    sum(target_bad_24m)::BIGINT AS bads
  FROM sample
  JOIN (SELECT feature, list(edge) AS edges FROM quantiles GROUP BY feature) USING (feature)
  GROUP BY ALL
)
SELECT
  feature,
  row_number() OVER (PARTITION BY feature ORDER BY edge) - 1 AS bin_no,
  nullif(edge, max(edge) OVER (PARTITION BY feature)) AS upper_edge,
  n,
  bads
FROM counted
