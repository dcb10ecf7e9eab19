-- with: register_report_headers
SELECT path, line_no, file_id FROM register_report_headers
