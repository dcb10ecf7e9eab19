-- with: shop_line_outcomes, classify_payments
SELECT file_id, line_num, customer_id, TIMESTAMP '2024-12-31 23:00:00' AS caentdate,
       carem AS cachknum, amount AS cachkamt, '2012010' AS caglcash, '9999984' AS cagldis,
       catype, careasoncode, carem
FROM shop_line_outcomes JOIN classify_payments USING (file_id, line_num)
