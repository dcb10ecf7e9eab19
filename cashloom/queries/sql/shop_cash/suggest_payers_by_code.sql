-- with: payer_lookups
-- DuckDB's edit distance counts bytes, so it only narrows the pairs; characters decide.
WITH letters AS (
    SELECT 'abcdefghijklmnopqrstuvwxyz' AS small
), typed AS (
    SELECT file_id, line_num, translate(trim(custcode, ' '), small, upper(small)) AS a
    FROM payer_lookups, letters
    WHERE code_matches + phone_matches = 0 AND a <> ''
), known AS (
    SELECT customer_id, translate(trim(custcode, ' '), small, upper(small)) AS b
    FROM customers, letters
    WHERE b <> ''
), nearby AS MATERIALIZED (
    SELECT a, b, customer_id
    FROM (SELECT DISTINCT a FROM typed), known
    WHERE levenshtein(a, b) <= 4
), near AS (
    SELECT DISTINCT a, customer_id, (a <> b)::INT AS distance
    FROM (SELECT *, unnest(range(length(a) + 1)) AS n FROM nearby)
    WHERE left(a, n) = left(b, n)
      AND (a[n + 2:] = b[n + 2:] OR a[n + 1:] = b[n + 2:] OR a[n + 2:] = b[n + 1:])
)
SELECT file_id, line_num, customer_id, distance,
       count(*) OVER (PARTITION BY file_id, line_num) AS candidates
FROM typed JOIN near USING (a)
