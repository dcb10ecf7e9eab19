-- with: validate_response
SELECT path, pm_id, fipath, glacode, cagldis
FROM validate_response
LEFT JOIN (FROM card_config QUALIFY count(*) OVER (PARTITION BY card_type) = 1)
    ON card_type = finame[2]
