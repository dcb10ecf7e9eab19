-- with: read_response_file, guard_processed_files
SELECT path, line_num, file_id,
       CASE WHEN l.amount IS NULL THEN 'unknown_line'
            WHEN e.amount > 0 AND e.amount <> l.amount * 0.01 THEN 'amount_differs'
            WHEN e.cardnum IS NULL OR e.cardnum <> l.cardnum THEN 'card_differs' END AS problem,
       e.amount AS unpaid, (l.amount * 0.01)::DECIMAL(18, 2) AS requested
FROM read_response_file e
JOIN guard_processed_files USING (path)
LEFT JOIN request_lines l USING (file_id, line_num)
WHERE file_id IS NOT NULL AND problem IS NOT NULL
