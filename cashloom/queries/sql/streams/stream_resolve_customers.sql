-- with: accepted_details
SELECT path, line_no, amount, coalesce(by_code, by_phone) AS customer_id,
       CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_phone IS NOT NULL THEN 'phone'
            ELSE 'none' END AS matched_by
FROM (SELECT *,
             (SELECT min(customer_id) FROM customers c WHERE c.custcode = d.custcode) AS by_code,
             (SELECT min(customer_id) FROM phone_services
              WHERE dn_num = '50' || phone_number AND cs_deactiv_date IS NULL) AS by_phone
      FROM accepted_details d)
