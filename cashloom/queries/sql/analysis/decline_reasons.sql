WITH settled AS (
    SELECT date_trunc('month', l.entdate)::DATE AS charge_month, pm_id,
           coalesce(l.err_id, 'none') AS err_id, amount, amount_paid,
           count(*) OVER (PARTITION BY charge_month, pm_id) AS charges
    FROM request_lines l JOIN request_files USING (file_id)
    WHERE status = 'X'
)
SELECT charge_month, pm_id, err_id, label AS err_desc, count(*) AS declined,
       sum(amount * 0.01)::DECIMAL(18, 2) AS unpaid, count(*) / max(charges) AS rate
FROM settled LEFT JOIN billing_codes ON kind = 'bank_error' AND code = err_id
WHERE amount_paid = 0
GROUP BY ALL
