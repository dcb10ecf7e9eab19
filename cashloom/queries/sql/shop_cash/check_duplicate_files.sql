-- with: rank_duplicate_files
SELECT file_id,
       CASE is_duplicate WHEN true THEN '10' WHEN false THEN '01'
                         ELSE file_status END AS file_status,
       amount, quantity
FROM payment_files LEFT JOIN rank_duplicate_files USING (file_id)
