-- with: accepted_details
WITH sections AS (
    SELECT arrived_at, path, header_line_no AS line_no,
           sum(amount)::DECIMAL(18, 2) AS amount, count(*) AS quantity
    FROM accepted_details JOIN landing_files USING (path)
    GROUP BY arrived_at, path, header_line_no
)
SELECT path, line_no, amount, quantity, IF(row_number() OVER alike = 1, '01', '10') AS file_status,
       first_value(path) OVER alike AS first_path, first_value(line_no) OVER alike AS first_line_no
FROM sections
WINDOW alike AS (PARTITION BY amount, quantity ORDER BY arrived_at, path, line_no)
