-- Every version of every visit with the time it was valid; a delete only ends the version before it.
WITH candidates AS (
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price,
         utc_offset_min, loaded_at AS valid_from, 0 AS rank, CAST(NULL AS BIGINT) AS update_id, false AS deleted
  FROM visits
  UNION ALL
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price,
         utc_offset_min, updated_at, 1, update_id, lower(op) = 'delete'
  FROM visit_updates
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, valid_from
                               ORDER BY rank DESC, update_id DESC NULLS LAST) AS pick
  FROM candidates WHERE transaction_id IS NOT NULL
),
versions AS (
  SELECT *, (SELECT min(later.valid_from) FROM candidates later
             WHERE later.transaction_id = ranked.transaction_id AND later.valid_from > ranked.valid_from) AS valid_to
  FROM ranked WHERE pick = 1
)
SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price, utc_offset_min,
       valid_from, valid_to, CASE WHEN rank = 1 THEN 'update' ELSE 'base' END AS source
FROM versions WHERE NOT deleted
