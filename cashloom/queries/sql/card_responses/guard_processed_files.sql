-- with: validate_response
SELECT path, file_id, IF(processed = 'X', -14, NULL) AS code
FROM validate_response
LEFT JOIN (FROM request_files QUALIFY count(*) OVER (PARTITION BY finame) = 1) USING (finame)
