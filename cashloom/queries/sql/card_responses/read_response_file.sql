-- with: response_records, validate_response
SELECT path, TRY_CAST(fields[1] AS BIGINT) AS line_num, line_no,
       nullif(fields[2], '') AS cardnum,
       (TRY_CAST(fields[3] AS BIGINT) * 0.01)::DECIMAL(18, 2) AS amount,
       nullif(split_part(fields[4], ';', 1), '') AS err_id,
       count(*) OVER (PARTITION BY path, line_num) AS times_listed
FROM response_records JOIN validate_response USING (path)
WHERE verdict = 'ok' AND role = 'entry'
QUALIFY line_no = max(line_no) OVER (PARTITION BY path, line_num)
