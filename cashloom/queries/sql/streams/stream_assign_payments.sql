-- with: allocate_fifo_many
SELECT ohxact, customer_id, sum(a.applied)::DECIMAL(18, 2) AS applied, min(remaining) AS ohopnamt_gl
FROM allocate_fifo_many a
GROUP BY ALL
HAVING sum(a.applied) > 0
