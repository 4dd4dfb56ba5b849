-- Landing runs that delivered days older than a day an earlier run delivered.
WITH per_batch AS (
  SELECT batch_id, min(dt) AS batch_dt, max(dt) AS max_dt, count(DISTINCT seq) AS records
  FROM feed_records GROUP BY batch_id
), linked AS (
  SELECT *, max(max_dt) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_dt
  FROM per_batch
)
SELECT batch_id, batch_dt, prior_max_dt, CAST(prior_max_dt - batch_dt AS INTEGER) AS days_late, records
FROM linked WHERE batch_dt < prior_max_dt
