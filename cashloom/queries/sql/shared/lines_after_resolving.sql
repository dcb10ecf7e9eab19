-- with: append_staging, files_after_check
-- All staged lines, old and new, with their payer and whether a posting run takes them.
WITH resolved AS (
    SELECT file_id, line_num, amount, processed,
           coalesce(customer_id,
                    (SELECT min(c.customer_id) FROM customers c WHERE c.custcode = l.custcode),
                    (SELECT min(p.customer_id) FROM phone_services p
                     WHERE dn_num = '50' || phone_number
                       AND cs_deactiv_date IS NULL)) AS customer_id
    FROM append_staging l
)
SELECT r.*,
       file_status = '01' AND customer_id IS NOT NULL AND processed IS NULL AS attempted,
       attempted AND amount >= 0 AND paymntresp IS NOT DISTINCT FROM 'X' AS is_posted
FROM resolved r JOIN files_after_check USING (file_id) LEFT JOIN customers USING (customer_id)
