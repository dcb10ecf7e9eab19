WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (SELECT DISTINCT file_id, custcode, phone_number, amount FROM payment_lines)
    QUALIFY size >= 5
)
SELECT a.file_id, b.file_id AS other_file_id, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a
JOIN members b
    ON a.file_id < b.file_id AND a.amount = b.amount
    AND a.custcode IS NOT DISTINCT FROM b.custcode
    AND a.phone_number IS NOT DISTINCT FROM b.phone_number
GROUP BY a.file_id, b.file_id, a.size, b.size
HAVING 10 * count(*) >= 6 * (a.size + b.size - count(*))
