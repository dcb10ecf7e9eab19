WITH charged AS (
    SELECT customer_id, count(*) AS charges, count(DISTINCT file_id) AS requests,
           sum(amount * 0.01)::DECIMAL(18, 2) AS requested,
           (SELECT coalesce(sum(ohopnamt_gl), 0) FROM ledger o
            WHERE o.customer_id = l.customer_id)::DECIMAL(18, 2) AS debt
    FROM request_lines l JOIN request_files USING (file_id)
    WHERE processed IS DISTINCT FROM 'X'
    GROUP BY customer_id
)
SELECT *, (requested - greatest(debt, 0))::DECIMAL(18, 2) AS excess
FROM charged
WHERE charges > 1 AND excess > 0
