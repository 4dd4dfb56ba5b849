-- Per vendor: latest rows with a discounted price, all latest rows, and the share at 3 places.
WITH stg AS (
  SELECT * FROM product_price WHERE product_name IS NOT NULL AND price_rand IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name, vendor
                                 ORDER BY observed_at DESC, batch_id DESC, seq DESC, id DESC) AS rn
    FROM stg) WHERE rn = 1
), agg AS (
  SELECT vendor, count(*) FILTER (WHERE discounted_price_rand IS NOT NULL) AS products_discounted,
         count(*) AS products_with_latest_observation
  FROM latest GROUP BY vendor
)
SELECT vendor, products_discounted, products_with_latest_observation,
       CAST(((2 * CAST(products_discounted AS HUGEINT) * 1000 + products_with_latest_observation)
             // (2 * products_with_latest_observation)) / 1000 AS DECIMAL(4,3)) AS discounted_share
FROM agg
