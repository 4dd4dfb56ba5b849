-- Daily statistics per vendor and UTC day; the mean is the exact ratio rounded half away from zero.
WITH stg AS (
  SELECT vendor, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS price_date, ingested_at,
         coalesce(discounted_price_rand, price_rand) AS p
  FROM product_price WHERE product_name IS NOT NULL AND price_rand IS NOT NULL
), agg AS (
  SELECT vendor, price_date, count(*) AS n, sum(CAST(round(p * 100) AS HUGEINT)) AS s,
         min(p) AS mn, max(p) AS mx, max(ingested_at) AS last_ingested_at
  FROM stg GROUP BY vendor, price_date
)
SELECT vendor || '|' || strftime(price_date, '%Y-%m-%d') AS trend_key, price_date, vendor,
       n AS observation_count,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100 AS DECIMAL(10,2)) AS avg_effective_price_rand,
       CAST(mn AS DECIMAL(10,2)) AS min_effective_price_rand,
       CAST(mx AS DECIMAL(10,2)) AS max_effective_price_rand,
       last_ingested_at
FROM agg
