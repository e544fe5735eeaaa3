-- Report B with days on each site's own clock.
WITH zones AS (
  SELECT site_id, max(time_zone) AS time_zone FROM sites
  WHERE site_id IS NOT NULL AND time_zone IS NOT NULL GROUP BY site_id
),
eligible AS (
  SELECT v.site_id, CASE WHEN z.time_zone IS NOT NULL THEN timezone(z.time_zone, v.entry_time)
              ELSE timezone('UTC', v.entry_time) + v.utc_offset_min * INTERVAL 1 MINUTE END AS clock,
         COALESCE(CAST(CAST(v.price AS VARCHAR) AS DECIMAL(18,2)), 0) AS amount
  FROM visits v LEFT JOIN zones z ON v.site_id = z.site_id
  WHERE v.transaction_id IS NOT NULL AND v.site_id IS NOT NULL AND v.user_id IS NOT NULL
    AND v.vehicle_id IS NOT NULL AND v.payment_status IS NOT NULL AND v.entry_time IS NOT NULL
    AND lower(v.payment_status) = 'payment completed'
)
SELECT site_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM eligible WHERE isodow(clock) IN (6, 7) GROUP BY site_id
