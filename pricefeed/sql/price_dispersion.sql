-- Per product and UTC day: vendors quoting, lowest and highest vendor day price, and the spread.
WITH per_vendor AS (
  SELECT product_name, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS price_date, vendor,
         min(coalesce(discounted_price_rand, price_rand)) AS p
  FROM product_price WHERE product_name IS NOT NULL AND price_rand IS NOT NULL
  GROUP BY ALL
), daily AS (
  SELECT product_name, price_date, count(*) AS vendors, min(p) AS low, max(p) AS high
  FROM per_vendor GROUP BY ALL
)
SELECT product_name, price_date, vendors, CAST(low AS DECIMAL(10,2)) AS lowest_price_rand,
       CAST(high AS DECIMAL(10,2)) AS highest_price_rand, CAST(high - low AS DECIMAL(11,2)) AS spread_rand,
       CASE WHEN low > 0 THEN CAST((high - low) AS DOUBLE) / CAST(low AS DOUBLE) END AS relative_spread
FROM daily
