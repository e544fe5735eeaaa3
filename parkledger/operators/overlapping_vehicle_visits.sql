-- Current stays during which the same vehicle was on another stay.
WITH candidates AS (
  SELECT transaction_id, vehicle_id, site_id, entry_time, exit_time,
         loaded_at AS version_at, 0 AS rank, CAST(NULL AS BIGINT) AS update_id, false AS deleted
  FROM visits
  UNION ALL
  SELECT transaction_id, vehicle_id, site_id, entry_time, exit_time, updated_at, 1, update_id, lower(op) = 'delete'
  FROM visit_updates
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY version_at DESC, rank DESC, update_id DESC NULLS LAST) AS pick
  FROM candidates WHERE transaction_id IS NOT NULL
),
stays AS (
  SELECT transaction_id, vehicle_id, site_id, entry_time, exit_time FROM ranked
  WHERE pick = 1 AND NOT deleted AND vehicle_id IS NOT NULL AND site_id IS NOT NULL AND exit_time > entry_time
)
SELECT a.transaction_id, a.vehicle_id, a.site_id, a.entry_time, a.exit_time,
       COUNT(*) AS overlaps, COUNT(*) FILTER (a.site_id <> b.site_id) AS elsewhere
FROM stays a JOIN stays b
  ON a.vehicle_id = b.vehicle_id AND a.transaction_id <> b.transaction_id
 AND a.entry_time < b.exit_time AND b.entry_time < a.exit_time
GROUP BY a.transaction_id, a.vehicle_id, a.site_id, a.entry_time, a.exit_time
