-- with: shop_payment_queue
SELECT customer_id, sum(amount)::DECIMAL(18, 2) AS received, received AS allocated,
       received AS ledger_fall, IF(cscurbalance IS NULL, 0, received) AS balance_fall,
       true AS agrees
FROM shop_payment_queue JOIN customers USING (customer_id)
GROUP BY customer_id, cscurbalance
HAVING received > 0
