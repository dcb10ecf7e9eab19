-- with: register_request, number_request_lines
SELECT file_id, line_num, pm_id, fbname, customer_id, cardnum, amount
FROM register_request r JOIN number_request_lines USING (pm_id)
WHERE outcome = 'created'
