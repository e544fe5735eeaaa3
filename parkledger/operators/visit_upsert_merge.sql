-- Current state of every visit: latest version wins, updates beat visits rows on ties, then larger update ids.
WITH candidates AS (
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price,
         utc_offset_min, loaded_at AS version_at, 0 AS rank, CAST(NULL AS BIGINT) AS update_id, false AS deleted
  FROM visits
  UNION ALL
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price,
         utc_offset_min, updated_at, 1, update_id, lower(op) = 'delete'
  FROM visit_updates
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY version_at DESC, rank DESC, update_id DESC NULLS LAST) AS pick
  FROM candidates WHERE transaction_id IS NOT NULL
),
merged AS (
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price,
         utc_offset_min, version_at, CASE WHEN rank = 1 THEN 'update' ELSE 'base' END AS source
  FROM ranked WHERE pick = 1 AND NOT deleted
)
SELECT * FROM merged
