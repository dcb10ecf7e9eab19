SELECT file_id,
       count(line_num) FILTER (processed IS NULL AND customer_id IS NOT NULL) AS attempted,
       count(processed) AS done_before,
       count(line_num) FILTER (processed IS NULL AND customer_id IS NULL) AS waiting,
       IF(waiting = 0, '02', '01') AS file_status
FROM payment_files f LEFT JOIN payment_lines USING (file_id)
WHERE f.file_status = '01'
GROUP BY file_id
