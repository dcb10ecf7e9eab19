SELECT a.file_id, coalesce(b.line_num, 0) + 1 AS first_missing, a.line_num - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing
FROM payment_lines a
ASOF LEFT JOIN (SELECT * FROM payment_lines WHERE line_num > 0) b
    ON a.file_id = b.file_id AND a.line_num > b.line_num
WHERE a.line_num > coalesce(b.line_num, 0) + 1
