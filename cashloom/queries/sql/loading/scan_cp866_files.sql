-- with: route_layouts, landed_lines
WITH padded AS (
    SELECT *, line || repeat(' ', 100) AS p
    FROM route_layouts JOIN landed_lines USING (path)
    WHERE action = 'load'
)
SELECT path, line_no, line,
       CASE source WHEN 'center/shop_1' THEN p[7] = 'U' AND p[11] = '1'
                   WHEN 'center/shop_2' THEN p[7] = 'U' AND p[11] = '3'
                   WHEN 'center/shop_3' THEN p[7] = 'U' AND p[11] = '4'
                   ELSE p[55:56] = '33' END AS is_header,
       IF(source = 'east/shop_1', p[7:8] = ': ',
          p[1] = '|' AND p[7] <> ' ' AND p[51] <> '0' AND p[62] = ' ') AS is_detail
FROM padded
