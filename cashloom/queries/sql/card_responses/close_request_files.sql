-- with: gate_response_files, validate_response
WITH answered AS (
    SELECT file_id, ficount, fiamount, 'X' AS processed, true AS closed_now
    FROM gate_response_files JOIN validate_response USING (path)
    WHERE result = 'accepted'
)
SELECT * FROM answered
UNION ALL
SELECT file_id, ficount, fiamount, processed, false
FROM request_files ANTI JOIN answered USING (file_id)
