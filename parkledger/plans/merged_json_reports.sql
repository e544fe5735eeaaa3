-- Each report as one JSON object over all sites, zero entries left out.
WITH eligible AS (
  SELECT site_id, CAST(weekofyear(timezone('UTC', entry_time)) AS INTEGER) AS week_year,
         CAST(isodow(timezone('UTC', entry_time)) AS INTEGER) AS iso_day, COALESCE(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)), 0) AS amount
  FROM visits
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
),
docs AS (
  SELECT 'A' AS report, site_id, '"' || CAST(site_id AS VARCHAR) || '"' || ':' || CAST(total AS VARCHAR) AS part FROM a WHERE total <> 0
  UNION ALL
  SELECT 'B', site_id, '"' || CAST(site_id AS VARCHAR) || '"' || ':' || CAST(total AS VARCHAR) FROM b WHERE total <> 0
  UNION ALL
  SELECT 'C', site_id, '"' || CAST(site_id AS VARCHAR) || '"' || ':{' || string_agg('"' || CAST(week_year AS VARCHAR) || '"' || ':' || CAST(total AS VARCHAR), ',' ORDER BY week_year) || '}'
  FROM c WHERE total <> 0 GROUP BY site_id
  UNION ALL
  SELECT 'D', site_id, '"' || CAST(site_id AS VARCHAR) || '"' || ':{' || string_agg('"' || week_range || '":' || CAST(total AS VARCHAR), ',' ORDER BY week_year) || '}'
  FROM d WHERE total <> 0 GROUP BY site_id
),
names AS (SELECT unnest(['A', 'B', 'C', 'D']) AS report)
SELECT n.report, '{' || COALESCE(string_agg(d.part, ',' ORDER BY d.site_id), '') || '}' AS json
FROM names n LEFT JOIN docs d USING (report) GROUP BY n.report
