-- Every logged drift event with its rank, newest first.
SELECT id, vendor, field, kind, old_type, new_type, detected_at,
       row_number() OVER (ORDER BY detected_at DESC, batch_id DESC, seq DESC, id DESC) AS position
FROM schema_drift_log
