SELECT customer_id, count(*) AS invoices,
       sum(IF(age <= 30, due, 0))::DECIMAL(18, 2) AS days_0_30,
       sum(IF(age > 30 AND age <= 60, due, 0))::DECIMAL(18, 2) AS days_31_60,
       sum(IF(age > 60 AND age <= 90, due, 0))::DECIMAL(18, 2) AS days_61_90,
       sum(IF(age > 90, due, 0))::DECIMAL(18, 2) AS days_over_90,
       sum(IF(age IS NULL, due, 0))::DECIMAL(18, 2) AS undated,
       sum(due)::DECIMAL(18, 2) AS total
FROM (SELECT customer_id, ohopnamt_gl AS due, DATE '2024-12-31' - entdate::DATE AS age
      FROM ledger
      WHERE customer_id IS NOT NULL AND ohstatus = 'IN' AND ohopnamt_gl > 0)
GROUP BY customer_id
