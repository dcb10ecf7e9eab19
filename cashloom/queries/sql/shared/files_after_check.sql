-- with: register_report_headers, append_staging
-- All staged files, old and new, with their status after loading and checking.
WITH compared AS (
    SELECT file_id,
           IF(file_id = min(file_id) OVER (PARTITION BY sum(amount), count(*)),
              '01', '10') AS verdict
    FROM append_staging
    WHERE file_status = '00'
    GROUP BY file_id
)
SELECT file_id, coalesce(verdict, file_status) AS file_status
FROM (SELECT file_id, file_status FROM payment_files
      UNION ALL
      SELECT file_id, file_status FROM register_report_headers)
LEFT JOIN compared USING (file_id)
