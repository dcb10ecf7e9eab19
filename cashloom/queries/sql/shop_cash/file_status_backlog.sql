-- with: file_status_dimension
SELECT f.file_status, gl_code, description,
       count(DISTINCT file_id) AS file_count,
       min(entdate) AS oldest,
       count(line_num) AS line_count,
       coalesce(sum(l.amount), 0)::DECIMAL(18, 2) AS amount,
       count(line_num) FILTER (processed IS NULL) AS waiting_lines,
       coalesce(sum(l.amount) FILTER (processed IS NULL), 0)::DECIMAL(18, 2) AS waiting_amount
FROM payment_files f
JOIN file_status_dimension USING (file_id)
LEFT JOIN payment_lines l USING (file_id)
GROUP BY ALL
