WITH periods AS (
    SELECT strftime(range, '%Y-%m') AS period
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)
), invoices AS (
    SELECT ohxact, coalesce(ohglar, 'unknown') AS account, coalesce(ohopnamt_gl, 0) AS still_open,
           least(greatest(strftime(entdate, '%Y-%m'), '2023-01'), '2024-12') AS billed_in
    FROM ledger WHERE ohstatus = 'IN'
), payments AS (
    SELECT ohxact, cadamt_gl,
           least(greatest(strftime(caentdate, '%Y-%m'), billed_in), '2024-12') AS paid_in
    FROM cash_details JOIN receipts ON caxact = cadxact JOIN invoices ON ohxact = cadoxact
), states AS (
    SELECT account, period,
           IF(billed_in = period, still_open + coalesce(sum(cadamt_gl), 0), 0) AS new_debt,
           coalesce(sum(cadamt_gl) FILTER (paid_in = period), 0) AS cash,
           IF(billed_in <= period,
              still_open + coalesce(sum(cadamt_gl) FILTER (paid_in > period), 0), 0) AS rest
    FROM invoices CROSS JOIN periods LEFT JOIN payments USING (ohxact)
    GROUP BY ohxact, account, period, billed_in, still_open
)
SELECT account, period, sum(rest - new_debt + cash)::DECIMAL(18, 2) AS opening,
       sum(new_debt)::DECIMAL(18, 2) AS billed, sum(cash)::DECIMAL(18, 2) AS collected,
       sum(rest)::DECIMAL(18, 2) AS closing, count(*) FILTER (rest > 0) AS open_invoices
FROM states GROUP BY account, period
