-- with: open_balance, eligible_card_customers
SELECT prgcode,
       row_number() OVER (PARTITION BY prgcode ORDER BY open_amount DESC, customer_id)::INT
           AS debt_rank,
       customer_id, open_amount AS debt,
       open_amount::DOUBLE / (sum(open_amount) OVER (PARTITION BY prgcode))::DOUBLE AS share,
       customer_id IN (SELECT customer_id FROM eligible_card_customers) AS by_card
FROM customers JOIN open_balance USING (customer_id)
WHERE prgcode IS NOT NULL AND open_amount > 0
QUALIFY debt_rank <= 20
