-- Silver rows missing a product name or a base price, by id.
SELECT 'product_name' AS check_column, id FROM product_price WHERE product_name IS NULL
UNION ALL
SELECT 'price_rand' AS check_column, id FROM product_price WHERE price_rand IS NULL
