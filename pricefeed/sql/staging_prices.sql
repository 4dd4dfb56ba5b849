-- Usable observations (name and base price present) with the effective price.
SELECT id, batch_id, seq, vendor, product_name, price_rand, discounted_price_rand, original_price_rand,
       CAST(coalesce(discounted_price_rand, price_rand) AS DECIMAL(10,2)) AS effective_price_rand,
       schema_drift_fields, observed_at, ingested_at
FROM product_price
WHERE product_name IS NOT NULL AND price_rand IS NOT NULL
