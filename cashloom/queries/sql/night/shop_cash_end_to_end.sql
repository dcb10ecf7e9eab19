-- with: files_after_check, lines_after_resolving, filter_open_invoices
WITH queue AS (
    SELECT file_id, line_num, amount AS paid,
           sum(amount) OVER (PARTITION BY customer_id ORDER BY file_id, line_num)
               - (SELECT coalesce(sum(ohopnamt_gl), 0) FROM filter_open_invoices o
                  WHERE o.customer_id = l.customer_id) AS surplus
    FROM lines_after_resolving l
    WHERE is_posted
), split AS (
    SELECT *, least(paid, greatest(surplus, 0)) AS left_over FROM queue
)
SELECT file_id,
       IF(f.file_status = '01' AND count(line_num) FILTER (processed IS NULL AND NOT attempted) = 0,
          '02', f.file_status) AS file_status,
       count(line_num) AS line_count,
       count(line_num) FILTER (customer_id IS NULL AND processed IS NULL) AS unresolved,
       count(paid) AS posted,
       count(line_num) FILTER (attempted AND NOT is_posted) AS rejected,
       coalesce(sum(paid - left_over), 0)::DECIMAL(18, 2) AS applied,
       coalesce(sum(left_over), 0)::DECIMAL(18, 2) AS advance
FROM files_after_check f
LEFT JOIN lines_after_resolving USING (file_id)
LEFT JOIN split USING (file_id, line_num)
GROUP BY file_id, f.file_status
