-- with: payer_lookups
SELECT file_id, line_num, coalesce(by_code, by_phone) AS customer_id,
       CASE WHEN code_matches > 0 THEN 'code' WHEN phone_matches > 0 THEN 'phone' ELSE 'none' END
           AS matched_by
FROM payer_lookups
