-- with: recorded_payments
SELECT *, (sum(amount) OVER history)::DECIMAL(18, 2) AS running_total,
       (pay_date - lag(pay_date) OVER history)::INT AS days_since_previous
FROM recorded_payments
WINDOW history AS (PARTITION BY customer_id ORDER BY pay_date, channel, file_id, line_num)
