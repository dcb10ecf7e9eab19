-- with: route_layouts, scan_cp866_files, carry_header_id
SELECT path, line_no,
       (SELECT coalesce(max(file_id), 0) FROM payment_files)
           + row_number() OVER (ORDER BY arrived_at, path, line_no) AS file_id,
       left(data_file, 15) AS file_name,
       TIMESTAMP '2024-12-31 23:00:00' AS entdate,
       gl_code,
       '00' AS file_status,
       (SELECT count(*) FROM carry_header_id d
        WHERE d.path = h.path AND d.header_line_no = h.line_no) AS details
FROM scan_cp866_files h JOIN route_layouts USING (path) JOIN landing_files USING (path)
WHERE is_header
