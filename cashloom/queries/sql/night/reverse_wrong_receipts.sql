WITH wrong AS (
    SELECT caxact, customer_id, cachkamt AS amount,
           CASE WHEN EXISTS (FROM payment_files f
                             WHERE f.file_id = r.payment_file_id AND file_status = '10')
                    THEN 'duplicate_file'
                WHEN EXISTS (FROM request_lines l
                             WHERE l.file_id = r.request_file_id AND l.line_num = r.line_num
                               AND status = 'X' AND l.amount > 0 AND amount_paid = 0)
                    THEN 'declined'
                WHEN EXISTS (FROM receipts e
                             WHERE e.payment_file_id = r.payment_file_id
                               AND e.line_num = r.line_num AND e.caxact < r.caxact)
                  OR EXISTS (FROM receipts e
                             WHERE e.request_file_id = r.request_file_id
                               AND e.line_num = r.line_num AND e.caxact < r.caxact)
                    THEN 'repeated' END AS reason
    FROM receipts r
), returned AS (
    SELECT caxact, l.customer_id, cadamt_gl
    FROM wrong JOIN cash_details ON cadxact = caxact JOIN ledger l ON ohxact = cadoxact
    WHERE reason IS NOT NULL
), totals AS (
    SELECT *, (SELECT coalesce(sum(cadamt_gl), 0) FROM returned d WHERE d.caxact = w.caxact) AS back,
           sum(amount) OVER (PARTITION BY customer_id) AS raised
    FROM wrong w WHERE reason IS NOT NULL
)
SELECT caxact, customer_id, reason, amount, back::DECIMAL(18, 2) AS restored,
       (amount - back)::DECIMAL(18, 2) AS unplaced,
       (c.cscurbalance + raised)::DECIMAL(18, 2) AS cscurbalance,
       ((SELECT coalesce(sum(ohopnamt_gl), 0) FROM ledger l WHERE l.customer_id = t.customer_id)
        + (SELECT coalesce(sum(cadamt_gl), 0) FROM returned d WHERE d.customer_id = t.customer_id)
       )::DECIMAL(18, 2) AS open_amount
FROM totals t LEFT JOIN customers c USING (customer_id)
