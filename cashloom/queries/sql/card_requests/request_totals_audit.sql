-- with: request_totals
SELECT file_id,
       CASE WHEN h.file_id IS NULL THEN 'no_header'
            WHEN t.file_id IS NULL THEN 'no_lines'
            WHEN h.fbcount <> t.fbcount THEN 'count'
            WHEN h.fbamount <> t.fbamount THEN 'amount' END AS problem,
       h.fbcount, coalesce(t.fbcount, 0) AS line_count,
       h.fbamount, coalesce(t.fbamount, 0) AS line_amount
FROM request_files h FULL JOIN request_totals t USING (file_id)
WHERE problem IS NOT NULL
