-- with: filter_open_invoices
-- Each payable invoice as the stretch from i0 to i1 of its customer's payable total.
SELECT *, i1 - ohopnamt_gl AS i0
FROM (SELECT *, sum(ohopnamt_gl) OVER (PARTITION BY customer_id ORDER BY ohxact) AS i1
      FROM filter_open_invoices)
