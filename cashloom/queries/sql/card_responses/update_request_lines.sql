-- with: reconcile_response
SELECT file_id, line_num, IF(declined, 0, amount) AS amount_paid, err_id, 'X' AS status
FROM reconcile_response
UNION ALL
SELECT file_id, line_num, amount_paid, err_id, status
FROM request_lines ANTI JOIN reconcile_response USING (file_id)
