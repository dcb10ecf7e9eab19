-- with: add_unbilled
SELECT *, (SELECT count(*) FROM ledger o WHERE o.customer_id = a.customer_id) AS ledger_rows
FROM add_unbilled a
WHERE debt >= 100
