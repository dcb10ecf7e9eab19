SELECT file_id, file_name, file_status, sum(amount)::DECIMAL(18, 2) AS amount, count(*) AS quantity
FROM payment_files JOIN payment_lines USING (file_id)
GROUP BY ALL
