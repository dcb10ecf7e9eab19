WITH charges AS (
    SELECT l.*, fbpath || '/' || fbname AS path, lower(fbname) AS name
    FROM request_files JOIN card_config USING (pm_id) JOIN request_lines l USING (file_id)
    WHERE processed IS DISTINCT FROM 'X' AND fbpath IS NOT NULL
)
SELECT file_id, 1::BIGINT AS line_no, path, name || ':' || count(*) || ';' AS line
FROM charges GROUP BY file_id, path, name
UNION ALL
SELECT file_id, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_num), path,
       line_num || ':' || cardnum || ':' || amount || ':' || strftime(entdate, '%d%m%Y') || ';'
FROM charges
UNION ALL
SELECT file_id, count(*) + 2, path, name || ':' || sum(amount) || ':control_group;'
FROM charges GROUP BY file_id, path, name
