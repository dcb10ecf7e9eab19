-- with: recorded_payments
WITH usual AS (
    SELECT customer_id, list_sort(list(amount))[(count(*) + 1) // 2] AS usual_amount,
           count(*) AS payments
    FROM recorded_payments
    WHERE channel = 'shop'
    GROUP BY customer_id
)
SELECT file_id, line_num, customer_id, amount, usual_amount, payments
FROM recorded_payments JOIN usual USING (customer_id)
WHERE channel = 'shop' AND payments >= 5 AND amount >= 10 * usual_amount
