-- The stored bins with the labels of their intervals, their level map and the bin of unlisted levels.
SELECT
  feature,
  kind,
  edges,
  [printf('%02d: (%s, %s]', i - 1, bounds[i], bounds[i + 1]) FOR i IN range(1, len(bounds))] AS intervals,
  map_from_entries(levels) AS level_bins,
  if(list_contains([entry.bin FOR entry IN levels], 'OTHER'), 'OTHER', '__UNSEEN__') AS fallback
FROM (
  SELECT
    *,
    ['-inf'] || [rtrim(rtrim(printf('%.6g', edge)::DECIMAL(38, 18)::VARCHAR, '0'), '.') FOR edge IN edges] || ['inf']
      AS bounds
  FROM feature_bins
)
