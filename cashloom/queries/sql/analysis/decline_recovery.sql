-- with: recorded_payments
SELECT d.file_id, d.line_num, d.customer_id, (d.amount * 0.01)::DECIMAL(18, 2) AS unpaid,
       min(pay_date) AS next_date,
       first(channel ORDER BY pay_date, channel) AS next_channel,
       coalesce(sum(p.amount) FILTER (pay_date <= entdate + 30), 0)::DECIMAL(18, 2)
           AS paid_in_30_days,
       paid_in_30_days >= unpaid AS recovered
FROM request_lines d
LEFT JOIN recorded_payments p ON p.customer_id = d.customer_id AND pay_date > entdate
WHERE status = 'X' AND amount_paid = 0
GROUP BY d.file_id, d.line_num, d.customer_id, d.amount
