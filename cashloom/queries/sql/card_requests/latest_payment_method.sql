SELECT * FROM payment_methods
WHERE seq_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY seq_id DESC) = 1
