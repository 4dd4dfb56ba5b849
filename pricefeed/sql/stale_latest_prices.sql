-- Latest prices observed more than 30 days before 2026-05-01T00:00:00Z.
WITH stg AS (
  SELECT *, coalesce(discounted_price_rand, price_rand) AS effective_price_rand
  FROM product_price WHERE product_name IS NOT NULL AND price_rand IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name, vendor
                                 ORDER BY observed_at DESC, batch_id DESC, seq DESC, id DESC) AS rn
    FROM stg) WHERE rn = 1
)
SELECT product_name, vendor, observed_at, CAST(effective_price_rand AS DECIMAL(10,2)) AS effective_price_rand,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch_us(observed_at)) / 86400000000) AS INTEGER)
         AS age_days
FROM latest
WHERE observed_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 30 DAY
