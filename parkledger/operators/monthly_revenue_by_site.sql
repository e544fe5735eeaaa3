-- Revenue per site and calendar month on the site's own clock, zero-filled over each site's active months.
WITH zones AS (
  SELECT site_id, max(time_zone) AS time_zone FROM sites
  WHERE site_id IS NOT NULL AND time_zone IS NOT NULL GROUP BY site_id
),
eligible AS (
  SELECT v.site_id,
         CAST(date_trunc('month', CASE WHEN z.time_zone IS NOT NULL THEN timezone(z.time_zone, v.entry_time)
              ELSE timezone('UTC', v.entry_time) + v.utc_offset_min * INTERVAL 1 MINUTE END) AS DATE) AS month,
         COALESCE(CAST(CAST(v.price AS VARCHAR) AS DECIMAL(18,2)), 0) AS amount
  FROM visits v LEFT JOIN zones z ON v.site_id = z.site_id
  WHERE v.transaction_id IS NOT NULL AND v.site_id IS NOT NULL AND v.user_id IS NOT NULL
    AND v.vehicle_id IS NOT NULL AND v.payment_status IS NOT NULL AND v.entry_time IS NOT NULL
    AND lower(v.payment_status) = 'payment completed'
),
sums AS (SELECT site_id, month, SUM(amount) AS total FROM eligible GROUP BY site_id, month),
ranges AS (SELECT site_id, min(month) AS first, max(month) AS last FROM sums GROUP BY site_id)
SELECT r.site_id, CAST(g.month AS DATE) AS month, CAST(COALESCE(s.total, 0) AS DECIMAL(18,2)) AS total
FROM ranges r,
     LATERAL (SELECT unnest(generate_series(r.first, r.last, INTERVAL 1 MONTH)) AS month) g
LEFT JOIN sums s ON s.site_id = r.site_id AND s.month = CAST(g.month AS DATE)
