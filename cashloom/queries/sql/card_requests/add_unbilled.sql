-- with: eligible_card_customers
SELECT e.*,
       ((SELECT coalesce(sum(ohopnamt_gl), 0) FROM ledger o WHERE o.customer_id = e.customer_id)
        + IF(pm_id = 1, coalesce(unbilled, 0), 0))::DECIMAL(18, 2) AS debt
FROM eligible_card_customers e JOIN customers USING (customer_id)
