-- uses: rule_checks
SELECT rule_id, loan_id, count(*) AS failing FROM rule_checks WHERE fails GROUP BY rule_id, loan_id
