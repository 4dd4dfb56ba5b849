-- Per product and UTC day, every vendor at that day's lowest effective price.
WITH stg AS (
  SELECT product_name, vendor, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS price_date,
         coalesce(discounted_price_rand, price_rand) AS p
  FROM product_price WHERE product_name IS NOT NULL AND price_rand IS NOT NULL
), day AS (
  SELECT product_name, price_date, min(p) AS cheapest, count(DISTINCT vendor) AS vendors_quoting
  FROM stg GROUP BY product_name, price_date
)
SELECT DISTINCT s.product_name, s.price_date, s.vendor, CAST(d.cheapest AS DECIMAL(10,2)) AS cheapest_price_rand,
       d.vendors_quoting
FROM stg s JOIN day d USING (product_name, price_date)
WHERE s.p = d.cheapest
