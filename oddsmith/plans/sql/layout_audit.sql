-- The widths of the lines of both kinds of file in every archive.
WITH expected AS (
  SELECT archive_id, unnest(['orig', 'perf']) AS kind, unnest([31, 35]) AS fields
  FROM (SELECT DISTINCT archive_id FROM file_lines)
),
files AS (
  SELECT
    e.archive_id,
    kind,
    count(width) AS line_count,
    min(width) AS min_width,
    max(width) AS max_width,
    count(*) FILTER (width <> fields) AS bad_lines,
    line_count > 0 AND bad_lines = 0 AS file_ok
  FROM expected AS e
  LEFT JOIN (SELECT *, len(string_split(line, '|')) AS width FROM file_lines) AS l
    ON l.archive_id = e.archive_id AND starts_with(file_name, kind || '_')
  GROUP BY e.archive_id, kind
)
SELECT *, bool_and(file_ok) OVER (PARTITION BY archive_id) AS staged FROM files
