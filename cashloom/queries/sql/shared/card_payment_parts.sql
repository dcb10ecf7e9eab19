-- with: card_payment_queue, invoice_queue
WITH parts AS (
    SELECT file_id, line_num, IF(i1 <= p1, 'full', 'partial') AS kind, ohxact AS invoice_id,
           ohglar AS cadglar, (least(p1, i1) - greatest(p0, i0))::DECIMAL(18, 2) AS cadamt_gl
    FROM card_payment_queue JOIN invoice_queue USING (customer_id)
    WHERE i0 <= p1 AND i1 > p0
    UNION ALL
    SELECT file_id, line_num, 'advance', NULL, '9999994', advance
    FROM card_payment_queue
    WHERE advance > 0
)
SELECT file_id, line_num,
       row_number() OVER (PARTITION BY file_id, line_num
                          ORDER BY invoice_id NULLS LAST) AS detail_no,
       kind, invoice_id, cadglar, cadamt_gl,
       (SELECT DISTINCT code
        FROM (SELECT kind AS list, code, unnest(versions) AS v FROM billing_codes)
        WHERE list = 'currency' AND v.gl_curr = 'X') AS gl_currency
FROM parts
