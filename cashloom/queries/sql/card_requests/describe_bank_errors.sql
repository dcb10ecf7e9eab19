SELECT file_id, line_num, err_id,
       (SELECT label FROM billing_codes WHERE kind = 'bank_error' AND code = err_id) AS err_desc
FROM request_lines
