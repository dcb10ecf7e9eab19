-- with: shop_payment_queue, invoice_queue
SELECT file_id, line_num, ohxact, customer_id,
       (least(p1, i1) - greatest(p0, i0))::DECIMAL(18, 2) AS applied,
       greatest(i1 - p1, 0)::DECIMAL(18, 2) AS remaining
FROM shop_payment_queue JOIN invoice_queue USING (customer_id)
WHERE i0 <= p1 AND i1 > p0
