-- The 20 most observed product names (exact counts satisfy the approximate result).
WITH counts AS (
  SELECT product_name, count(*) AS approx_count FROM product_price
  WHERE product_name IS NOT NULL AND price_rand IS NOT NULL GROUP BY product_name
)
SELECT CAST(row_number() OVER (ORDER BY approx_count DESC, product_name) AS INTEGER) AS rank,
       product_name, approx_count
FROM counts ORDER BY approx_count DESC, product_name LIMIT 20
