-- One row per landed record with its number of copies.
SELECT batch_id, seq, any_value(vendor) AS vendor, any_value(dt) AS dt, any_value(scraped_at) AS scraped_at,
       any_value(raw_payload) AS raw_payload, count(*) AS copies
FROM feed_records GROUP BY batch_id, seq
