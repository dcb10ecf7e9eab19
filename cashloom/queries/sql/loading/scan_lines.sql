-- with: discover_files, landed_lines
SELECT path, data_file, line_no, line FROM discover_files JOIN landed_lines USING (path)
