SELECT 'shop' AS channel, file_id, line_num, customer_id, entdate::DATE AS pay_date, amount
FROM payment_lines JOIN payment_files USING (file_id)
WHERE customer_id IS NOT NULL AND amount > 0 AND file_status IN ('01', '02')
UNION ALL
SELECT 'card', file_id, line_num, customer_id, entdate, (amount_paid * 0.01)::DECIMAL(18, 2)
FROM request_lines
WHERE status = 'X' AND amount_paid > 0
