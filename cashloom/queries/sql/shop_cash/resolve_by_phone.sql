-- with: payer_lookups
SELECT file_id, line_num, by_phone AS customer_id FROM payer_lookups
