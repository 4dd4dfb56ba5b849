-- Current known type of every vendor field: the type of its latest logged event.
SELECT vendor, field, type, events, last_batch_id FROM (
  SELECT vendor, field, new_type AS type, batch_id AS last_batch_id,
         count(*) OVER (PARTITION BY vendor, field) AS events,
         row_number() OVER (PARTITION BY vendor, field ORDER BY batch_id DESC, seq DESC, id DESC) AS rn
  FROM schema_drift_log) WHERE rn = 1
