-- with: card_payment_queue
SELECT customer_id, count(*) AS payments, sum(money)::DECIMAL(18, 2) AS paid,
       least(sum(money), payable)::DECIMAL(18, 2) AS applied,
       greatest(sum(money) - payable, 0)::DECIMAL(18, 2) AS advance
FROM card_payment_queue
GROUP BY customer_id, payable
