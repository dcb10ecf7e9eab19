-- with: load_audit, route_layouts
SELECT arrived_at::DATE AS arrival_date, gl_code, count(*) AS reports,
       sum(loaded)::BIGINT AS payments, sum(amount)::DECIMAL(18, 2) AS amount,
       sum(bad)::BIGINT AS bad
FROM load_audit JOIN route_layouts USING (path) JOIN landing_files USING (path)
GROUP BY ALL
