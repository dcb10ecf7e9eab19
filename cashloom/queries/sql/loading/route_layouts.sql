WITH named AS (
    SELECT path,
           nullif(array_to_string(string_split(path, '/')[2:-2], '/'), '') AS source,
           string_split(path, '/')[-1] AS data_file,
           octet_length(content) AS size_bytes
    FROM landing_files
    WHERE starts_with(path, 'cash/')
), accounts(source, account) AS (
    VALUES ('center/shop_1', '2012010'), ('center/shop_2', '2012050'),
           ('center/shop_3', '2012020'), ('east/shop_1', '2062010')
)
SELECT path, source, data_file,
       CASE WHEN ends_with(data_file, '.proc') OR data_file = 'payments.fifo' THEN 'ignore'
            WHEN account IS NULL THEN 'no_layout'
            ELSE 'load' END AS action,
       IF(action = 'load', account, NULL) AS gl_code,
       size_bytes
FROM named LEFT JOIN accounts USING (source)
