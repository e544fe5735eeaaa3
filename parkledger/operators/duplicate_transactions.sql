-- Transaction ids on two or more rows: rows, distinct versions and first and last load.
WITH versions AS (
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price,
         utc_offset_min, loaded_at, count(*) AS copies
  FROM visits WHERE transaction_id IS NOT NULL
  GROUP BY ALL
)
SELECT transaction_id, CAST(SUM(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM versions GROUP BY transaction_id HAVING SUM(copies) >= 2
