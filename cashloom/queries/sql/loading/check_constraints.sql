-- with: checked_details
SELECT path, line_no, reason FROM checked_details
