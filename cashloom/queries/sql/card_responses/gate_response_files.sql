-- with: validate_response, read_response_file, guard_processed_files, attach_card_config
WITH alone AS (
    SELECT path, arrived_at, file_id,
           CASE WHEN file_id IS NULL THEN 'unknown_request'
                WHEN code = -14 THEN 'already_processed'
                WHEN pm_id IS NULL THEN 'no_config'
                WHEN fipath IS NULL THEN 'bad_path'
                WHEN NOT starts_with(path, fipath || '/') THEN 'misplaced'
                WHEN verdict <> 'ok' THEN verdict
                WHEN EXISTS (FROM read_response_file e JOIN request_lines l USING (line_num)
                             WHERE e.path = g.path AND l.file_id = g.file_id
                               AND e.amount > 0 AND e.amount <> l.amount * 0.01)
                    THEN 'amount_mismatch'
                ELSE 'accepted' END AS own_result
    FROM guard_processed_files g
    JOIN attach_card_config USING (path)
    JOIN validate_response USING (path)
    JOIN landing_files USING (path)
), in_turn AS (
    SELECT path, file_id,
           IF(bool_or(own_result = 'accepted') OVER earlier, 'already_processed', own_result)
               AS result
    FROM alone
    WINDOW earlier AS (PARTITION BY file_id ORDER BY arrived_at, path
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE result WHEN 'accepted' THEN 0 WHEN 'wrong_name' THEN -11 WHEN 'bad_path' THEN -12
                      WHEN 'misplaced' THEN -13 WHEN 'already_processed' THEN -14 END AS code
FROM in_turn
