-- uses: rule_report
FROM rule_report WHERE rule_id IN ('L01', 'P01')
