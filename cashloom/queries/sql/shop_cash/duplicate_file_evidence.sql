-- with: rank_duplicate_files
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, custcode, phone_number, amount) AS nth
    FROM payment_lines
)
SELECT d.file_id, kept_file_id, d.amount, quantity,
       count(k.file_id) AS shared_lines, count(k.file_id) = quantity AS same_content
FROM rank_duplicate_files d
JOIN copies c USING (file_id)
LEFT JOIN copies k
    ON k.file_id = kept_file_id AND k.nth = c.nth AND k.amount = c.amount
    AND k.custcode IS NOT DISTINCT FROM c.custcode
    AND k.phone_number IS NOT DISTINCT FROM c.phone_number
WHERE is_duplicate
GROUP BY d.file_id, kept_file_id, d.amount, quantity
