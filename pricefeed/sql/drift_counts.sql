-- Logged drift per vendor and kind.
SELECT vendor, kind, count(*) AS events, count(DISTINCT field) AS fields,
       min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at
FROM schema_drift_log GROUP BY vendor, kind
