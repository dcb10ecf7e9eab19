-- with: payer_lookups
SELECT * EXCLUDE (custcode, phone_number)
FROM payer_lookups
WHERE code_matches > 1 OR phone_matches > 1 OR by_code <> by_phone
