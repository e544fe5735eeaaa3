-- Change against the calendar week before, across year ends; a site's first week compares with 0.
WITH eligible AS (
  SELECT site_id, CAST(date_trunc('week', timezone('UTC', entry_time)) AS DATE) AS monday,
         COALESCE(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)), 0) AS amount
  FROM visits
  WHERE transaction_id IS NOT NULL AND site_id IS NOT NULL AND user_id IS NOT NULL
    AND vehicle_id IS NOT NULL AND payment_status IS NOT NULL AND entry_time IS NOT NULL
    AND lower(payment_status) = 'payment completed'
),
sums AS (SELECT site_id, monday, SUM(amount) AS total FROM eligible GROUP BY site_id, monday),
ranges AS (SELECT site_id, min(monday) AS first, max(monday) AS last FROM sums GROUP BY site_id),
filled AS (
  SELECT r.site_id, CAST(g.monday AS DATE) AS monday,
         CAST(COALESCE(s.total, 0) AS DECIMAL(18,2)) AS total
  FROM ranges r,
       LATERAL (SELECT unnest(generate_series(r.first, r.last, INTERVAL 7 DAY)) AS monday) g
  LEFT JOIN sums s ON s.site_id = r.site_id AND s.monday = CAST(g.monday AS DATE)
),
changed AS (
  SELECT site_id, monday, total,
         CAST(total - COALESCE(lag(total) OVER (PARTITION BY site_id ORDER BY monday), 0) AS DECIMAL(18,2)) AS change
  FROM filled
)
SELECT site_id, CAST(isoyear(monday) AS INTEGER) AS iso_year, CAST(weekofyear(monday) AS INTEGER) AS iso_week,
       total, change, CASE WHEN change > 0 THEN '+' WHEN change < 0 THEN '-' ELSE '' END AS sign
FROM changed
