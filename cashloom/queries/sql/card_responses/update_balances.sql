-- with: card_payment_queue
SELECT customer_id, count(money) AS payments, coalesce(sum(money), 0)::DECIMAL(18, 2) AS paid,
       (c.cscurbalance - paid)::DECIMAL(18, 2) AS cscurbalance
FROM customers c LEFT JOIN card_payment_queue USING (customer_id)
GROUP BY customer_id, c.cscurbalance
