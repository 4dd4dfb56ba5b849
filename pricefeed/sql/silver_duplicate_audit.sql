-- Observations loaded more than once into silver.
SELECT batch_id, seq, count(*) AS copies,
       count(DISTINCT (vendor, product_name, price_rand, discounted_price_rand, original_price_rand,
                       extras, schema_drift_fields, observed_at)) AS contents,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(*) - 1 AS extra_ids
FROM product_price GROUP BY batch_id, seq HAVING count(*) > 1
