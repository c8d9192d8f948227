-- uses: rule_report
FROM rule_report WHERE rule_id IN ('L02', 'P02')
