-- The modelling book with a number on every row and the channel recoded.
SELECT
  * REPLACE (CASE channel = 'R' WHEN true THEN 'RETAIL' WHEN false THEN 'THIRD_PARTY' END AS channel),
  sample_role = 'train' AND target_bad_24m IS NOT NULL AS in_sample,
  row_number() OVER () AS row_id
FROM model_loans
