-- with: recorded_payments
SELECT depth::INT AS depth,
       IF(depth >= 1, strftime(pay_date, '%Y-%m'), 'all') AS pay_month,
       IF(depth >= 2, p.channel, 'all') AS channel,
       IF(depth >= 3, coalesce(c.prgcode, 'unknown'), 'all') AS prgcode,
       count(*) AS payments, count(DISTINCT customer_id) AS payers,
       sum(amount)::DECIMAL(18, 2) AS amount
FROM recorded_payments p LEFT JOIN customers c USING (customer_id), range(4) AS depths(depth)
GROUP BY ALL
