-- with: recorded_payments
SELECT s.file_id, s.line_num, customer_id, amount,
       count(*) OVER (PARTITION BY s.file_id, s.line_num) AS matches,
       c.file_id AS card_file_id, c.line_num AS card_line_num,
       (c.pay_date - s.pay_date)::INT AS days_apart
FROM recorded_payments s JOIN recorded_payments c USING (customer_id, amount)
WHERE s.channel = 'shop' AND c.channel = 'card' AND abs(days_apart) <= 7
QUALIFY row_number() OVER (PARTITION BY s.file_id, s.line_num
                           ORDER BY abs(days_apart), c.pay_date, c.file_id, c.line_num) = 1
