-- with: checked_details
SELECT path, line_no, header_line_no, gl_code, line_num, custcode, phone_number, amount
FROM checked_details
WHERE reason IS NULL
