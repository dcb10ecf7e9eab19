-- with: detail_fields
SELECT * EXCLUDE (source, line) FROM detail_fields WHERE source <> 'east/shop_1'
