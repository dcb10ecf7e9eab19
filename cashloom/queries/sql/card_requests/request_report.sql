-- with: latest_contract_contact, describe_bank_errors
SELECT file_id, line_num, custcode, left(concat(cclname, ' ', ccfname), 40) AS customer_name,
       cardnum,
       (amount * 0.01)::DECIMAL(18, 2) AS amount,
       (amount_paid * 0.01)::DECIMAL(18, 2) AS amount_paid,
       l.err_id, err_desc, status
FROM request_lines l
JOIN customers USING (customer_id)
JOIN latest_contract_contact USING (customer_id)
JOIN describe_bank_errors USING (file_id, line_num)
ORDER BY file_id, line_num
