-- Latest effective price per product and vendor and its premium over the cheapest vendor.
WITH stg AS (
  SELECT *, coalesce(discounted_price_rand, price_rand) AS effective_price_rand
  FROM product_price WHERE product_name IS NOT NULL AND price_rand IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name, vendor
                                 ORDER BY observed_at DESC, batch_id DESC, seq DESC, id DESC) AS rn
    FROM stg) WHERE rn = 1
)
SELECT product_name, vendor,
       CAST(effective_price_rand AS DECIMAL(10,2)) AS effective_price_rand,
       CAST(min(effective_price_rand) OVER (PARTITION BY product_name) AS DECIMAL(10,2)) AS cheapest_price_rand,
       CAST(effective_price_rand - min(effective_price_rand) OVER (PARTITION BY product_name) AS DECIMAL(11,2))
         AS premium_over_cheapest_rand,
       observed_at
FROM latest
