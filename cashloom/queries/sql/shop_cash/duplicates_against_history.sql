-- with: file_totals
SELECT n.file_id, amount, quantity, count(*) AS matches, min(e.file_id) AS earlier_file_id,
       arg_min(e.file_name = n.file_name, e.file_id) AS same_name
FROM file_totals n JOIN file_totals e USING (amount, quantity)
WHERE n.file_status = '00' AND e.file_status IN ('01', '02') AND e.file_id < n.file_id
GROUP BY ALL
