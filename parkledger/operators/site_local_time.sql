-- Every visit's entry on its site's zone clock, else on the clock the source wrote.
WITH zones AS (
  SELECT site_id, max(time_zone) AS time_zone FROM sites
  WHERE site_id IS NOT NULL AND time_zone IS NOT NULL GROUP BY site_id
),
placed AS (
  SELECT v.transaction_id, v.site_id, v.entry_time, z.time_zone,
         CASE WHEN z.time_zone IS NOT NULL THEN timezone(z.time_zone, v.entry_time)
              ELSE timezone('UTC', v.entry_time) + v.utc_offset_min * INTERVAL 1 MINUTE END AS entry_site,
         CASE WHEN z.time_zone IS NOT NULL THEN 'zone' ELSE 'written' END AS clock
  FROM visits v LEFT JOIN zones z ON v.site_id = z.site_id
)
SELECT transaction_id, site_id, entry_time, time_zone, entry_site, clock,
       CAST(weekofyear(entry_site) AS INTEGER) AS iso_week, CAST(isodow(entry_site) AS INTEGER) AS iso_day
FROM placed
