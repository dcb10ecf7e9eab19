-- with: card_payment_queue
SELECT file_id, line_num, customer_id, TIMESTAMP '2024-12-31 23:00:00' AS caentdate,
       finame AS cachknum, money AS cachkamt, glacode AS caglcash, cagldis,
       1 AS catype, 17 AS careasoncode, 'IT' AS causername, 'Automatic card payment' AS carem
FROM card_payment_queue
