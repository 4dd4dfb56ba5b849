-- Drift events missing the types their kind requires.
SELECT id, vendor, field, kind FROM schema_drift_log
WHERE (kind = 'type_change' AND (old_type IS NULL OR new_type IS NULL))
   OR (kind = 'new_field' AND new_type IS NULL)
