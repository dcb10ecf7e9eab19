-- with: next_request_names, filter_threshold
WITH totals AS (
    SELECT n.*, count(amount) AS fbcount, coalesce(sum(amount), 0)::BIGINT AS fbamount
    FROM next_request_names n LEFT JOIN filter_threshold USING (pm_id)
    GROUP BY ALL
), created AS (
    SELECT min(pm_id) AS pm_id, name AS fbname, row_number() OVER (ORDER BY min(pm_id)) AS place
    FROM totals
    WHERE usable AND fbcount > 0
    GROUP BY name
)
SELECT pm_id,
       CASE WHEN fbcount = 0 THEN 'empty' WHEN place IS NULL THEN 'refused' ELSE 'created' END
           AS outcome,
       (SELECT coalesce(max(file_id), 0) FROM request_files) + place AS file_id,
       seq_id, fbname, 'I' || fbname[2:] AS finame, fbcount, fbamount
FROM totals LEFT JOIN created USING (pm_id)
