-- Each foregone payment of the current visits with the vehicle's next paid visit.
WITH versions AS (
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, price,
         loaded_at AS version_at, 0 AS rank, NULL::BIGINT AS update_id, false AS deleted
  FROM visits
  UNION ALL
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, price,
         updated_at, 1, update_id, lower(op) = 'delete'
  FROM visit_updates
),
latest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY version_at DESC, rank DESC, update_id DESC) = 1
),
known AS (
  SELECT * FROM latest
  WHERE NOT deleted AND site_id IS NOT NULL AND user_id IS NOT NULL AND vehicle_id IS NOT NULL
    AND payment_status IS NOT NULL AND entry_time IS NOT NULL
)
SELECT f.transaction_id, f.site_id, f.user_id, f.vehicle_id, f.entry_time, f.price,
       p.transaction_id AS next_transaction_id, p.site_id AS next_site_id, p.entry_time AS next_entry_time
FROM known f
LEFT JOIN known p
  ON p.vehicle_id = f.vehicle_id AND lower(p.payment_status) = 'payment completed' AND p.entry_time > f.entry_time
WHERE lower(f.payment_status) = 'payment foregone'
QUALIFY row_number() OVER (PARTITION BY f.transaction_id ORDER BY p.entry_time, p.transaction_id) = 1
