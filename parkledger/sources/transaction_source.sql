-- Visits conformed to the typed columns; entry_local is the written wall clock.
SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time,
       CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price,
       timezone('UTC', entry_time) + utc_offset_min * INTERVAL 1 MINUTE AS entry_local
FROM visits
