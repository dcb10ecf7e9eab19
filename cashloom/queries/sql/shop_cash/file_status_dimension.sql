SELECT file_id, file_name, file_status,
       (SELECT label FROM billing_codes WHERE kind = 'file_status' AND code = file_status)
           AS description
FROM payment_files
