-- with: add_unbilled
SELECT pm_id, customer_id, cardnum, (debt * 100)::BIGINT AS amount
FROM add_unbilled
WHERE debt >= 100
