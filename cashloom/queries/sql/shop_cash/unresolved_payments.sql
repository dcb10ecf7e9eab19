-- with: payer_lookups
SELECT file_id, line_num, amount,
       IF(custcode IS NULL, 'missing', 'unknown') AS code_problem,
       CASE WHEN phone_number IS NULL THEN 'missing'
            WHEN NOT EXISTS (FROM phone_services WHERE dn_num = '50' || phone_number) THEN 'unknown'
            WHEN NOT EXISTS (FROM phone_services
                             WHERE dn_num = '50' || phone_number AND cs_deactiv_date IS NULL)
                THEN 'deactivated'
            ELSE 'no_owner' END AS phone_problem,
       (DATE '2024-12-31' - entdate::DATE)::INT AS age_days
FROM payer_lookups JOIN payment_files USING (file_id)
WHERE code_matches + phone_matches = 0 AND file_status IN ('00', '01')
