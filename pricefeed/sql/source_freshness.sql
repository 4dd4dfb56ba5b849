-- Freshness of silver at three moments.
WITH latest AS (SELECT max(ingested_at) AS latest FROM product_price),
checks AS (
  SELECT unnest([TIMESTAMPTZ '2026-05-01 12:00:00+00', TIMESTAMPTZ '2026-05-02 12:00:00+00',
                 TIMESTAMPTZ '2026-05-03 12:00:00+00']) AS as_of
)
SELECT as_of, latest, (epoch_us(as_of) - epoch_us(latest)) / 3600000000.0 AS age_hours,
       CASE WHEN latest IS NULL THEN 'error'
            WHEN (epoch_us(as_of) - epoch_us(latest)) <= 24 * 3600000000 THEN 'pass'
            WHEN (epoch_us(as_of) - epoch_us(latest)) <= 48 * 3600000000 THEN 'warn'
            ELSE 'error' END AS status
FROM checks, latest
