-- Report D over report C on each site's own clock.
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
),
weeks AS (SELECT site_id, CAST(weekofyear(clock) AS INTEGER) AS week_year, amount FROM eligible),
spine AS (
  SELECT s.site_id, CAST(w.week AS INTEGER) AS week_year, CAST(0 AS DECIMAL(18,2)) AS amount
  FROM (SELECT DISTINCT site_id FROM eligible) s, range(1, 53) w(week)
),
c AS (
  SELECT site_id, week_year, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
  FROM (SELECT * FROM weeks UNION ALL SELECT * FROM spine) GROUP BY site_id, week_year
)
SELECT r1.site_id, r1.week_year,
       CAST(r2.week_year AS VARCHAR) || '-' || CAST(r1.week_year AS VARCHAR) AS week_range,
       CASE WHEN r1.total - r2.total > 0 THEN '+' WHEN r1.total - r2.total < 0 THEN '-' ELSE '' END AS sign,
       CAST(r1.total - r2.total AS DECIMAL(18,2)) AS total
FROM c r1 JOIN c r2 ON r1.site_id = r2.site_id AND r1.week_year - 1 = r2.week_year
