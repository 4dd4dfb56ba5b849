-- Days on which a vendor's day price of a product differs from its previous observed day.
WITH stg AS (
  SELECT product_name, vendor, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS price_date, batch_id, seq, id,
         coalesce(discounted_price_rand, price_rand) AS p
  FROM product_price WHERE product_name IS NOT NULL AND price_rand IS NOT NULL
), day AS (
  SELECT product_name, vendor, price_date, p AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name, vendor, price_date
                                 ORDER BY batch_id DESC, seq DESC, id DESC) AS rn FROM stg) WHERE rn = 1
), linked AS (
  SELECT *, lag(price_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
  FROM day WINDOW w AS (PARTITION BY product_name, vendor ORDER BY price_date)
)
SELECT product_name, vendor, price_date, previous_date, CAST(previous_price AS DECIMAL(10,2)) AS previous_price,
       CAST(price AS DECIMAL(10,2)) AS price, CAST(price - previous_price AS DECIMAL(11,2)) AS change
FROM linked WHERE previous_date IS NOT NULL AND price IS DISTINCT FROM previous_price
