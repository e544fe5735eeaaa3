-- Reports A-D over the current visits after applying the change feed.
WITH candidates AS (
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price,
         utc_offset_min, loaded_at AS version_at, 0 AS rank, CAST(NULL AS BIGINT) AS update_id, false AS deleted
  FROM visits
  UNION ALL
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price,
         utc_offset_min, updated_at, 1, update_id, lower(op) = 'delete'
  FROM visit_updates
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY version_at DESC, rank DESC, update_id DESC NULLS LAST) AS pick
  FROM candidates WHERE transaction_id IS NOT NULL
),
merged AS (SELECT * FROM ranked WHERE pick = 1 AND NOT deleted),
eligible AS (
  SELECT site_id, CAST(weekofyear(timezone('UTC', entry_time)) AS INTEGER) AS week_year,
         CAST(isodow(timezone('UTC', entry_time)) AS INTEGER) AS iso_day, COALESCE(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)), 0) AS amount
  FROM merged
  WHERE transaction_id IS NOT NULL AND site_id IS NOT NULL AND user_id IS NOT NULL
    AND vehicle_id IS NOT NULL AND payment_status IS NOT NULL AND entry_time IS NOT NULL
    AND lower(payment_status) = 'payment completed'
),
a AS (SELECT site_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS total FROM eligible GROUP BY site_id),
b AS (SELECT site_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS total FROM eligible WHERE iso_day IN (6, 7) GROUP BY site_id),
spine AS (
  SELECT s.site_id, CAST(w.week AS INTEGER) AS week_year, CAST(0 AS DECIMAL(18,2)) AS amount
  FROM (SELECT DISTINCT site_id FROM eligible) s, range(1, 53) w(week)
),
c AS (
  SELECT site_id, week_year, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
  FROM (SELECT site_id, week_year, amount FROM eligible UNION ALL SELECT * FROM spine)
  GROUP BY site_id, week_year
),
d AS (
  SELECT r1.site_id, r1.week_year, CAST(r2.week_year AS VARCHAR) || '-' || CAST(r1.week_year AS VARCHAR) AS week_range,
         CASE WHEN r1.total - r2.total > 0 THEN '+' WHEN r1.total - r2.total < 0 THEN '-' ELSE '' END AS sign,
         CAST(r1.total - r2.total AS DECIMAL(18,2)) AS total
  FROM c r1 JOIN c r2 ON r1.site_id = r2.site_id AND r1.week_year - 1 = r2.week_year
)
SELECT 'A' AS report, site_id, CAST(NULL AS INTEGER) AS week_year, CAST(NULL AS VARCHAR) AS week_range,
       CAST(NULL AS VARCHAR) AS sign, total FROM a
UNION ALL SELECT 'B', site_id, NULL, NULL, NULL, total FROM b
UNION ALL SELECT 'C', site_id, week_year, NULL, NULL, total FROM c
UNION ALL SELECT 'D', site_id, week_year, week_range, sign, total FROM d
