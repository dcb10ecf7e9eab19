-- with: gate_response_files, read_response_file
SELECT file_id, line_num, customer_id, l.amount, (e.amount > 0) IS TRUE AS declined,
       IF(e.line_no IS NULL, l.err_id, e.err_id) AS err_id
FROM gate_response_files
JOIN request_lines l USING (file_id)
LEFT JOIN read_response_file e USING (path, line_num)
WHERE result = 'accepted'
