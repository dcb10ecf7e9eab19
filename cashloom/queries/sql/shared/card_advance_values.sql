-- with: card_payment_queue
SELECT file_id, line_num, customer_id, 'CO' AS ohstatus, -advance AS ohopnamt_gl, glacode AS ohglar,
       finame AS reference, TIMESTAMP '2024-12-31 23:00:00' AS entdate
FROM card_payment_queue
WHERE advance > 0
