-- with: checked_details, scan_cp866_files
SELECT path, line_no, 'bad' AS kind, reason, line FROM checked_details WHERE reason IS NOT NULL
UNION ALL
SELECT path, line_no, 'discard', NULL, line FROM scan_cp866_files WHERE NOT (is_header OR is_detail)
