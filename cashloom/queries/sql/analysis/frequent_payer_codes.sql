SELECT custcode, count(*) AS line_count
FROM payment_lines
WHERE custcode IS NOT NULL
GROUP BY custcode
HAVING count(*) >= 0.002 * (SELECT count(custcode) FROM payment_lines)
