WITH holders AS (
    SELECT file_id, line_num, entdate::DATE AS pay_date,
           (SELECT p.customer_id FROM phone_services p
            WHERE dn_num = '50' || phone_number AND p.customer_id IS NOT NULL
              AND (cs_activ_date IS NULL OR cs_activ_date <= entdate::DATE)
              AND (cs_deactiv_date IS NULL OR entdate::DATE < cs_deactiv_date)
            ORDER BY cs_activ_date DESC NULLS LAST, p.customer_id LIMIT 1) AS holder_then,
           (SELECT min(p.customer_id) FROM phone_services p
            WHERE dn_num = '50' || phone_number AND cs_deactiv_date IS NULL) AS holder_now
    FROM payment_lines JOIN payment_files USING (file_id)
    WHERE phone_number IS NOT NULL
)
SELECT *, (holder_then <> holder_now) IS TRUE AS reassigned FROM holders
