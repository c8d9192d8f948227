-- uses: rule_checks
SELECT
  rule_id,
  if(rule_id LIKE 'L%', 'loans', 'performance') AS table_name,
  rule,
  count(*) FILTER (fails) AS failing,
  count(fails) AS checked,
  round((100 * failing / nullif(checked, 0))::DECIMAL(38, 11), 3)::DOUBLE AS pct_failing
FROM (
  VALUES
    ('L01', 'Id is absent or used before'),
    ('L02', 'Never appears in the monthly panel'),
    ('L03', 'No usable bureau score'),
    ('L04', 'No debt-to-income ratio'),
    ('L05', 'Debt-to-income ratio over 65'),
    ('L06', 'All liens together are less than the first lien'),
    ('L07', 'Note rate outside (0, 15]'),
    ('L08', 'No first payment month'),
    ('L09', 'Matures before its first payment'),
    ('P01', 'A loan''s month is reported more than once'),
    ('P02', 'Id belongs to no known loan'),
    ('P03', 'Status is still to be reported'),
    ('P04', 'Status is no known code'),
    ('P05', 'Age is below zero')
) AS rules (rule_id, rule)
LEFT JOIN rule_checks USING (rule_id)
GROUP BY rule_id, rule
