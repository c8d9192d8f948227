-- The last version of every updated loan month, with its number of versions.
-- uses: typed_updates
SELECT *, count(DISTINCT update_id) OVER (PARTITION BY loan_id, period_month) AS versions
FROM typed_updates
QUALIFY row_number() OVER (PARTITION BY loan_id, period_month ORDER BY received_at DESC, update_id DESC) = 1
