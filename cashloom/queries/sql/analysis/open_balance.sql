SELECT customer_id,
       coalesce(sum(ohopnamt_gl), 0)::DECIMAL(18, 2) AS open_amount,
       coalesce(sum(ohopnamt_gl) FILTER (ohstatus = 'IN' AND ohinvtype IN (5, 8)
                                         AND ohopnamt_gl > 0),
                0)::DECIMAL(18, 2) AS payable,
       coalesce(sum(ohopnamt_gl) FILTER (ohopnamt_gl < 0), 0)::DECIMAL(18, 2) AS credit,
       (cscurbalance - open_amount)::DECIMAL(18, 2) AS drift
FROM customers LEFT JOIN ledger USING (customer_id)
GROUP BY customer_id, cscurbalance
