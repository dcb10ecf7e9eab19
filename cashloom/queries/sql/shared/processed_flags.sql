-- with: pending_lines
SELECT file_id, line_num, IF(responsible IS NULL, processed, 'X') AS processed
FROM payment_lines LEFT JOIN pending_lines USING (file_id, line_num)
