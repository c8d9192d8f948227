WITH fields AS (
  SELECT *, regexp_replace(delivered, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text
  FROM (
    SELECT 'orig_raw' AS table_name, loan_sequence_number AS id, loan_sequence_number AS delivered FROM orig_raw
    UNION ALL
    SELECT 'perf_raw', loan_sequence_number, monthly_reporting_period FROM perf_raw
    UNION ALL
    SELECT 'perf_updates', loan_sequence_number, monthly_reporting_period FROM perf_updates
  )
)
SELECT
  table_name,
  CASE
    WHEN table_name = 'orig_raw' THEN if((text[2:3] || text[5]) !~ '^[0-9]{3}$', 'bad_loan_id', NULL)
    WHEN text !~ '^[0-9]{4}(0[1-9]|1[0-2])$' OR text < '0001' THEN 'bad_period'
    WHEN table_name = 'perf_updates' AND id IS NULL THEN 'null_loan_id'
    WHEN table_name = 'perf_updates' AND text IS NULL THEN 'null_period'
  END AS reason,
  if(reason LIKE 'bad%', delivered, NULL) AS offending_text,
  count(*) AS rejected_rows
FROM fields
WHERE reason IS NOT NULL
GROUP BY ALL
