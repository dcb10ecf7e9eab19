-- with: file_totals
SELECT file_id, amount, quantity FROM file_totals WHERE file_status = '00'
