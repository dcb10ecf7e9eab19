-- with: pending_lines, shop_payment_queue
SELECT file_id, line_num, customer_id, amount,
       IF(owed - least(p0, payable) > 0, 'payment', 'advance') AS outcome,
       (least(p1, payable) - least(p0, payable))::DECIMAL(18, 2) AS applied,
       (amount - applied)::DECIMAL(18, 2) AS advance
FROM shop_payment_queue
UNION ALL
SELECT file_id, line_num, customer_id, amount, IF(responsible, 'error', 'refused'), 0, 0
FROM pending_lines
WHERE NOT responsible OR amount < 0
