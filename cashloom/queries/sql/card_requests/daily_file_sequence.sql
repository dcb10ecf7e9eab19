SELECT pm_id,
       (SELECT count(*) + 1 FROM request_files r
        WHERE r.pm_id = c.pm_id AND entdate = DATE '2024-12-31')::INT AS seq_id
FROM card_config c
