SELECT file_id, line_num, amount, custcode, phone_number,
       (SELECT count(*) FROM customers c WHERE c.custcode = l.custcode) AS code_matches,
       (SELECT min(c.customer_id) FROM customers c WHERE c.custcode = l.custcode) AS by_code,
       (SELECT count(DISTINCT p.customer_id) FROM phone_services p
        WHERE dn_num = '50' || phone_number AND cs_deactiv_date IS NULL) AS phone_matches,
       (SELECT min(p.customer_id) FROM phone_services p
        WHERE dn_num = '50' || phone_number AND cs_deactiv_date IS NULL) AS by_phone
FROM payment_lines l
WHERE customer_id IS NULL AND processed IS NULL
