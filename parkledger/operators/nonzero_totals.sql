-- Report C without its zero weeks.
WITH eligible AS (
  SELECT site_id,
         CAST(weekofyear(timezone('UTC', entry_time)) AS INTEGER) AS week_year,
         COALESCE(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)), 0) AS amount
  FROM visits
  WHERE transaction_id IS NOT NULL AND site_id IS NOT NULL AND user_id IS NOT NULL
    AND vehicle_id IS NOT NULL AND payment_status IS NOT NULL AND entry_time IS NOT NULL
    AND lower(payment_status) = 'payment completed'
),
spine AS (
  SELECT s.site_id, CAST(w.week AS INTEGER) AS week_year, CAST(0 AS DECIMAL(18,2)) AS amount
  FROM (SELECT DISTINCT site_id FROM eligible) s, range(1, 53) w(week)
),
c AS (
  SELECT site_id, week_year, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
  FROM (SELECT * FROM eligible UNION ALL SELECT * FROM spine)
  GROUP BY site_id, week_year
),
d AS (
  SELECT r1.site_id, r1.week_year,
         CAST(r2.week_year AS VARCHAR) || '-' || CAST(r1.week_year AS VARCHAR) AS week_range,
         CAST(r1.total - r2.total AS DECIMAL(18,2)) AS total
  FROM c r1 JOIN c r2 ON r1.site_id = r2.site_id AND r1.week_year - 1 = r2.week_year
)
SELECT site_id, week_year, total FROM c WHERE total <> 0
