-- with: latest_payment_method
SELECT DISTINCT pm_id, customer_id, bankaccno AS cardnum
FROM card_config JOIN customers USING (prgcode) JOIN latest_payment_method USING (customer_id)
WHERE payment_type = -4 AND left(bankaccno, 6) = card_prefix
