-- with: accepted_details
SELECT * FROM accepted_details WHERE starts_with(path, 'cash/center/shop_1/')
