-- with: ingest_cash_files
-- A line without a header joins a new file of its id, unless that has a line of the same number.
SELECT file_id, file_status, gl_code, line_num, custcode, phone_number, amount,
       customer_id, processed
FROM payment_lines ANTI JOIN ingest_cash_files USING (file_id, line_num)
LEFT JOIN (SELECT file_id, file_status, gl_code FROM payment_files
           UNION ALL
           SELECT file_id, file_status, gl_code FROM register_report_headers) USING (file_id)
UNION ALL
SELECT file_id, '00', gl_code, line_num, custcode, phone_number, amount, NULL, NULL
FROM ingest_cash_files
