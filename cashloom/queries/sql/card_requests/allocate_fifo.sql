-- with: add_unbilled, invoice_queue
SELECT ohxact, customer_id, least(ohopnamt_gl, debt - i0)::DECIMAL(18, 2) AS applied,
       (ohopnamt_gl - applied)::DECIMAL(18, 2) AS remaining
FROM (SELECT DISTINCT ON (customer_id) * FROM add_unbilled WHERE debt >= 100 ORDER BY pm_id)
JOIN invoice_queue USING (customer_id)
WHERE i0 <= debt
