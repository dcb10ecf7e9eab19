-- with: landed_lines
-- The lines of each response up to its footer, with their role and their fault, if any.
WITH counted AS (
    SELECT *, lower(string_split(path, '/')[-1]) AS name, string_split(line, ':') AS fields,
           TRY_CAST(regexp_extract(first_value(line) OVER (PARTITION BY path ORDER BY line_no),
                                   '^[^:;]*:(\d{1,15});', 1) AS BIGINT) AS announced
    FROM landed_lines
    WHERE starts_with(path, 'bank/')
)
SELECT path, line_no, fields, announced,
       CASE WHEN line_no = 1 THEN 'header' WHEN line_no = announced + 2 THEN 'footer'
            ELSE 'entry' END AS role,
       CASE WHEN announced IS NULL THEN 'malformed'
            WHEN role = 'entry' THEN IF(
                regexp_matches(line, '^\d{1,15}:[^:;]{0,16}:-?\d{1,15}:[^:;]{0,2};'),
                NULL, 'malformed')
            WHEN role = 'footer' AND NOT regexp_matches(line, '^[^:;]*:-?\d{1,15}:')
                THEN 'malformed'
            WHEN fields[1] <> name THEN 'wrong_name'
            WHEN role = 'footer' AND len(fields) > 3 AND fields[3] NOT IN ('', 'control group')
                THEN 'bad_token' END AS fault
FROM counted
WHERE line_no = 1 OR line_no <= announced + 2
