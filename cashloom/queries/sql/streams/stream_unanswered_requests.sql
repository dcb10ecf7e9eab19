SELECT file_id, count(path) AS deliveries, min(arrived_at) AS first_arrival,
       CASE WHEN deliveries = 0 THEN IF(entdate + 5 < DATE '2024-12-31', 'overdue', 'waiting')
            ELSE IF(first_arrival::DATE <= entdate + 5, 'on_time', 'late') END AS verdict
FROM request_files
LEFT JOIN (FROM landing_files WHERE starts_with(path, 'bank/'))
    ON string_split(path, '/')[-1] = finame AND arrived_at::DATE >= entdate
WHERE processed IS DISTINCT FROM 'X'
GROUP BY file_id, entdate
