-- with: filter_open_invoices
SELECT file_id, line_num, customer_id, amount,
       customer_id IN (SELECT customer_id FROM customers WHERE paymntresp = 'X') AS responsible,
       (SELECT coalesce(sum(ohopnamt_gl), 0) FROM ledger o
        WHERE o.customer_id = l.customer_id AND ohstatus = 'IN' AND ohopnamt_gl > 0) AS owed,
       (SELECT coalesce(sum(ohopnamt_gl), 0) FROM filter_open_invoices o
        WHERE o.customer_id = l.customer_id) AS payable
FROM payment_lines l JOIN payment_files USING (file_id)
WHERE file_status = '01' AND customer_id IS NOT NULL AND processed IS NULL
