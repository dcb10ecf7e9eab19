-- with: pending_lines
SELECT customer_id, count(*) AS line_count, sum(amount)::DECIMAL(18, 2) AS amount, responsible,
       owed > 0 AS has_open_invoices, payable::DECIMAL(18, 2) AS payable
FROM pending_lines
GROUP BY ALL
