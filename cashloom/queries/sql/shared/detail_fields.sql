-- with: route_layouts, scan_cp866_files
WITH cut AS (
    SELECT path, line_no, line, source, gl_code, source = 'east/shop_1' AS east,
           trim(line[3:5], ' ') AS number,
           rtrim(IF(east, line[37:46], line[28:47]), ' ') AS code,
           IF(east, split_part(ltrim(replace(line[48:73], chr(9), ' '), ' '), ' ', 1),
              rtrim(line[54:60], ' ')) AS phone,
           trim(IF(east, line[91:97], line[62:71]), ' ') AS money
    FROM scan_cp866_files JOIN route_layouts USING (path)
    WHERE is_detail
)
SELECT path, line_no, gl_code,
       IF(regexp_full_match(number, '[0-9]+'), TRY_CAST(number AS BIGINT), NULL) AS line_num,
       nullif(code, '') AS custcode,
       nullif(phone, '') AS phone_number,
       IF(regexp_full_match(money, '-?[0-9]{0,5}(\.[0-9]{0,2})?')
              AND regexp_matches(money, '[0-9]'),
          TRY_CAST(money AS DECIMAL(18, 2)), NULL) AS amount,
       source, line
FROM cut
