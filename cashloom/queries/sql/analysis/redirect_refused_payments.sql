-- with: pending_lines, find_responsible_payer
SELECT file_id, line_num, customer_id, amount, responsible_id, hops,
       coalesce(outcome, 'unknown_customer') AS outcome
FROM pending_lines LEFT JOIN find_responsible_payer USING (customer_id)
WHERE NOT responsible
