-- with: scan_cp866_files
SELECT path, line_no,
       (SELECT max(h.line_no) FROM scan_cp866_files h
        WHERE h.path = d.path AND h.is_header AND h.line_no <= d.line_no) AS header_line_no
FROM scan_cp866_files d
WHERE is_detail
