-- uses: rule_report
FROM rule_report WHERE rule_id NOT IN ('L01', 'L02', 'P01', 'P02')
