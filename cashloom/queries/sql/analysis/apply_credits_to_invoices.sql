-- with: invoice_queue
WITH credits AS (
    SELECT ohxact AS credit_id, customer_id, -ohopnamt_gl AS worth,
           -sum(ohopnamt_gl) OVER (PARTITION BY customer_id ORDER BY ohxact) AS c1
    FROM ledger
    WHERE ohstatus = 'CO' AND ohopnamt_gl < 0
)
SELECT credit_id, ohxact AS invoice_id, customer_id,
       (least(c1, i1) - greatest(c1 - worth, i0))::DECIMAL(18, 2) AS applied,
       greatest(c1 - i1, 0)::DECIMAL(18, 2) AS credit_left,
       greatest(i1 - c1, 0)::DECIMAL(18, 2) AS invoice_left
FROM credits JOIN invoice_queue USING (customer_id)
WHERE i0 < c1 AND c1 - worth < i1
