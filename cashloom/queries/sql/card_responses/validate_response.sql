-- with: response_records
WITH judged AS (
    SELECT path,
           coalesce(first(fault ORDER BY line_no) FILTER (fault IS NOT NULL),
                    IF(bool_or(role = 'footer'), 'ok', 'malformed')) AS verdict,
           max(announced) AS announced,
           max(TRY_CAST(fields[2] AS BIGINT)) FILTER (role = 'footer') AS total,
           coalesce(sum(TRY_CAST(fields[3] AS BIGINT)) FILTER (role = 'entry'), 0) AS unpaid
    FROM landing_files LEFT JOIN response_records USING (path)
    WHERE starts_with(path, 'bank/')
    GROUP BY path
)
SELECT path, string_split(path, '/')[-1] AS finame, verdict,
       IF(verdict = 'ok', announced, NULL) AS ficount,
       IF(verdict = 'ok', total, NULL) AS fiamount,
       IF(verdict = 'ok', total = unpaid, NULL) AS total_matches
FROM judged
