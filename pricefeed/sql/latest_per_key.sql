-- Each vendor's latest observation of each product; ties go to the last arrival.
WITH stg AS (
  SELECT *, coalesce(discounted_price_rand, price_rand) AS effective_price_rand
  FROM product_price WHERE product_name IS NOT NULL AND price_rand IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_name, vendor
                               ORDER BY observed_at DESC, batch_id DESC, seq DESC, id DESC) AS rn
  FROM stg
)
SELECT product_name, vendor, id, price_rand, discounted_price_rand,
       CAST(effective_price_rand AS DECIMAL(10,2)) AS effective_price_rand, observed_at
FROM ranked WHERE rn = 1
