-- with: accepted_details, register_report_headers
SELECT d.path, d.line_no, file_id, d.gl_code, line_num, custcode, phone_number, amount
FROM accepted_details d
JOIN register_report_headers h ON h.path = d.path AND h.line_no = d.header_line_no
