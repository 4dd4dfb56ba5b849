-- The registry as it stood at 2026-03-01T00:00:00Z.
SELECT vendor, field, type FROM (
  SELECT vendor, field, new_type AS type,
         row_number() OVER (PARTITION BY vendor, field ORDER BY batch_id DESC, seq DESC, id DESC) AS rn
  FROM schema_drift_log WHERE detected_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00') WHERE rn = 1
