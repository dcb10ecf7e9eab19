-- with: file_fingerprints
SELECT *, first_value(file_id) OVER alike AS kept_file_id,
       row_number() OVER alike > 1 AS is_duplicate
FROM file_fingerprints
WINDOW alike AS (PARTITION BY amount, quantity ORDER BY file_id)
