WITH payments AS (
    SELECT strftime(caentdate, '%Y-%m') AS pay_month,
           CASE WHEN request_file_id IS NOT NULL THEN 'card'
                WHEN payment_file_id IS NOT NULL THEN 'shop' ELSE 'unknown' END AS channel,
           coalesce(prgcode, 'unknown') AS prgcode, cadoxact, cadamt_gl,
           greatest(caentdate::DATE - l.entdate::DATE, 0) AS wait
    FROM cash_details JOIN receipts ON caxact = cadxact JOIN ledger l ON ohxact = cadoxact
    LEFT JOIN customers c ON c.customer_id = l.customer_id
    WHERE cadamt_gl > 0 AND ohstatus = 'IN' AND l.entdate IS NOT NULL
), shares AS (
    SELECT *, sum(cadamt_gl) OVER (same ORDER BY wait) AS so_far, sum(cadamt_gl) OVER same AS whole
    FROM payments WINDOW same AS (PARTITION BY pay_month, channel, prgcode)
)
SELECT pay_month, channel, prgcode, count(DISTINCT cadoxact) AS invoices,
       sum(cadamt_gl)::DECIMAL(18, 2) AS amount,
       sum(cadamt_gl * wait)::DOUBLE / sum(cadamt_gl)::DOUBLE AS mean_days,
       (min(wait) FILTER (2 * so_far >= whole))::INT AS median_days,
       (min(wait) FILTER (10 * so_far >= 9 * whole))::INT AS p90_days
FROM shares GROUP BY pay_month, channel, prgcode
