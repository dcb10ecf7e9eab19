-- with: scan_cp866_files
SELECT path, line_no, 'header' AS record_type FROM scan_cp866_files WHERE is_header
UNION ALL
SELECT path, line_no, 'detail' FROM scan_cp866_files WHERE is_detail
UNION ALL
SELECT path, line_no, 'discard' FROM scan_cp866_files WHERE NOT (is_header OR is_detail)
