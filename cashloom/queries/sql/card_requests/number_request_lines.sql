-- with: filter_threshold
SELECT *, row_number() OVER (PARTITION BY pm_id ORDER BY customer_id, cardnum) AS line_num
FROM filter_threshold
