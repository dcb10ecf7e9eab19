WITH settled AS (
    SELECT *, row_number() OVER history AS nth, lead(file_id) OVER history IS NULL AS is_last
    FROM request_lines
    WHERE status = 'X'
    WINDOW history AS (PARTITION BY customer_id ORDER BY entdate, file_id, line_num)
), declined AS (
    SELECT *, nth - row_number() OVER (PARTITION BY customer_id ORDER BY nth) AS island
    FROM settled
    WHERE amount_paid = 0
)
SELECT first(file_id ORDER BY nth) AS first_file_id, first(line_num ORDER BY nth) AS first_line_num,
       customer_id, min(entdate) AS first_date, max(entdate) AS last_date,
       count(*) AS declines, count(DISTINCT cardnum) AS cards,
       last(err_id ORDER BY nth) AS last_err_id, bool_or(is_last) AS ongoing
FROM declined
GROUP BY customer_id, island
HAVING count(*) >= 3
