SELECT file_id, line_num, custcode, '50' || phone_number AS dn_num
FROM payment_lines
WHERE customer_id IS NULL AND processed IS NULL
