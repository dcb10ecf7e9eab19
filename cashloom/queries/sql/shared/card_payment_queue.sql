-- with: reconcile_response, filter_open_invoices
-- Each card payment as the stretch from p0 to p1 of all that its customer pays.
WITH paid AS (
    SELECT file_id, line_num, customer_id, (amount * 0.01)::DECIMAL(18, 2) AS money,
           finame, glacode, cagldis,
           sum(amount * 0.01) OVER (PARTITION BY customer_id ORDER BY file_id, line_num) AS p1,
           (SELECT coalesce(sum(ohopnamt_gl), 0) FROM filter_open_invoices o
            WHERE o.customer_id = r.customer_id) AS payable
    FROM reconcile_response r
    JOIN request_files USING (file_id)
    JOIN card_config ON card_type = finame[2]
    WHERE NOT declined AND amount >= 0
)
SELECT *, p1 - money AS p0, (least(p1, payable) - least(p0, payable))::DECIMAL(18, 2) AS applied,
       (money - applied)::DECIMAL(18, 2) AS advance
FROM paid
