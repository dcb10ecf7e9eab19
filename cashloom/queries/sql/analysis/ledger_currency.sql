SELECT (SELECT DISTINCT code FROM (SELECT kind, code, unnest(versions) AS v FROM billing_codes)
        WHERE kind = 'currency' AND v.gl_curr = 'X') AS gl_currency,
       ohglar, ohstatus, count(*) AS open_rows, sum(ohopnamt_gl)::DECIMAL(18, 2) AS open_amount
FROM ledger
WHERE ohopnamt_gl != 0
GROUP BY ohglar, ohstatus
