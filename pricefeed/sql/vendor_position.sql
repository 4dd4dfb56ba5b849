-- Vendor leaderboard: wins, win share, premiums and discount coverage, all rounded half away from zero.
WITH stg AS (
  SELECT *, coalesce(discounted_price_rand, price_rand) AS effective_price_rand
  FROM product_price WHERE product_name IS NOT NULL AND price_rand IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name, vendor
                                 ORDER BY observed_at DESC, batch_id DESC, seq DESC, id DESC) AS rn
    FROM stg) WHERE rn = 1
), cmp AS (
  SELECT vendor, discounted_price_rand,
         effective_price_rand - min(effective_price_rand) OVER (PARTITION BY product_name) AS premium
  FROM latest
), agg AS (
  SELECT vendor, count(*) AS products_listed, count(*) FILTER (WHERE premium = 0) AS times_as_cheapest,
         sum(CAST(round(premium * 100) AS HUGEINT)) AS s, max(premium) AS mx,
         count(*) FILTER (WHERE discounted_price_rand IS NOT NULL) AS products_discounted
  FROM cmp GROUP BY vendor
), tot AS (SELECT *, sum(times_as_cheapest) OVER () AS total_wins FROM agg)
SELECT vendor, products_listed, times_as_cheapest,
       CASE WHEN total_wins = 0 THEN NULL ELSE
         CAST(((2 * CAST(times_as_cheapest AS HUGEINT) * 1000 + total_wins) // (2 * total_wins)) / 1000
              AS DECIMAL(4,3)) END AS cheapest_win_share,
       CAST(sign(s) * ((2 * abs(s) + products_listed) // (2 * products_listed)) / 100 AS DECIMAL(11,2))
         AS avg_premium_over_cheapest_rand,
       CAST(mx AS DECIMAL(11,2)) AS max_premium_over_cheapest_rand,
       products_discounted,
       CAST(((2 * CAST(products_discounted AS HUGEINT) * 1000 + products_listed) // (2 * products_listed)) / 1000
            AS DECIMAL(4,3)) AS discounted_share
FROM tot
