-- with: detail_fields, carry_header_id
WITH faults AS (
    SELECT *, CASE WHEN header_line_no IS NULL THEN 'no_header'
                   WHEN line_num IS NULL THEN 'bad_line_num'
                   WHEN amount IS NULL THEN 'bad_amount'
                   WHEN length(phone_number) > 7 THEN 'long_phone' END AS fault
    FROM detail_fields JOIN carry_header_id USING (path, line_no)
)
SELECT *, coalesce(fault, IF(row_number() OVER same_number > 1, 'repeated_line', NULL)) AS reason
FROM faults
WINDOW same_number AS (PARTITION BY path, header_line_no, line_num, fault ORDER BY line_no)
