-- with: pending_lines
SELECT file_id, line_num, customer_id, responsible FROM pending_lines
