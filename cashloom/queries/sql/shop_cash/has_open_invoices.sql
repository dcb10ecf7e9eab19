-- with: pending_lines
SELECT file_id, line_num, customer_id, owed > 0 AS has_open_invoices FROM pending_lines
