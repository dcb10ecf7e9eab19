-- with: add_unbilled
SELECT pm_id, step::DECIMAL(18, 2) AS threshold,
       count(*) FILTER (debt >= step) AS charges,
       coalesce(sum(debt) FILTER (debt >= step), 0)::DECIMAL(18, 2) AS requested,
       coalesce(sum(debt) FILTER (debt > 0 AND debt < step), 0)::DECIMAL(18, 2) AS deferred
FROM card_config LEFT JOIN add_unbilled USING (pm_id),
     unnest([0, 25, 50, 100, 250, 500, 1000]) AS steps(step)
GROUP BY pm_id, step
