-- One row per observation: its first load.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, seq ORDER BY ingested_at, id) AS rn FROM product_price
) WHERE rn = 1
