-- with: card_payment_parts
SELECT ohxact, customer_id,
       (o.ohopnamt_gl - coalesce(received, 0))::DECIMAL(18, 2) AS ohopnamt_gl,
       coalesce(o.ohopnamt_gl - received, o.ohopnamt_doc)::DECIMAL(18, 2) AS ohopnamt_doc,
       received IS NOT NULL AS visited
FROM ledger o
LEFT JOIN (SELECT invoice_id, sum(cadamt_gl) AS received FROM card_payment_parts GROUP BY ALL)
    ON invoice_id = ohxact
