-- uses: typed_performance, winning_updates
SELECT *, NULL::BIGINT AS update_id FROM typed_performance ANTI JOIN winning_updates USING (loan_id, period_month)
UNION ALL
SELECT * EXCLUDE (received_at, versions) FROM winning_updates
