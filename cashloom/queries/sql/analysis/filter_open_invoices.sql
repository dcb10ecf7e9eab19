SELECT ohxact, customer_id, ohopnamt_gl, ohopnamt_doc, ohglar
FROM ledger
WHERE ohstatus = 'IN' AND ohinvtype IN (5, 8) AND ohopnamt_gl > 0
