-- Per vendor: listed products, cheapest wins and the exact average premium rounded half away from zero.
WITH stg AS (
  SELECT *, coalesce(discounted_price_rand, price_rand) AS effective_price_rand
  FROM product_price WHERE product_name IS NOT NULL AND price_rand IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name, vendor
                                 ORDER BY observed_at DESC, batch_id DESC, seq DESC, id DESC) AS rn
    FROM stg) WHERE rn = 1
), cmp AS (
  SELECT vendor, effective_price_rand - min(effective_price_rand) OVER (PARTITION BY product_name) AS premium
  FROM latest
), agg AS (
  SELECT vendor, count(*) AS products_listed, count(*) FILTER (WHERE premium = 0) AS times_as_cheapest,
         sum(CAST(round(premium * 100) AS HUGEINT)) AS s, count(*) AS n, max(premium) AS mx
  FROM cmp GROUP BY vendor
)
SELECT vendor, products_listed, times_as_cheapest,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100 AS DECIMAL(11,2)) AS avg_premium_over_cheapest_rand,
       CAST(mx AS DECIMAL(11,2)) AS max_premium_over_cheapest_rand
FROM agg
