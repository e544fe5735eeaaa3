-- Lines of the four report files: title, item count, then the report lines in order.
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
lines AS (
  SELECT 'reportResultA.txt' AS file, 1 AS line_no, 'Result A:' AS text
  UNION ALL SELECT 'reportResultA.txt', 2, CAST((SELECT count(*) FROM a) AS VARCHAR) || ' items'
  UNION ALL SELECT 'reportResultA.txt', 2 + row_number() OVER (ORDER BY site_id),
                   chr(9) || CAST(site_id AS VARCHAR) || ': ' || CAST(total AS VARCHAR) FROM a
  UNION ALL SELECT 'reportResultB.txt', 1, 'Result B:'
  UNION ALL SELECT 'reportResultB.txt', 2, CAST((SELECT count(*) FROM b) AS VARCHAR) || ' items'
  UNION ALL SELECT 'reportResultB.txt', 2 + row_number() OVER (ORDER BY site_id),
                   chr(9) || CAST(site_id AS VARCHAR) || ': ' || CAST(total AS VARCHAR) FROM b
  UNION ALL SELECT 'reportResultC.txt', 1, 'Result C:'
  UNION ALL SELECT 'reportResultC.txt', 2, CAST((SELECT count(*) FROM c) AS VARCHAR) || ' items'
  UNION ALL SELECT 'reportResultC.txt', 2 + row_number() OVER (ORDER BY site_id, week_year),
                   chr(9) || 'Site ' || CAST(site_id AS VARCHAR) || ', Week ' || CAST(week_year AS VARCHAR) || ', $' || CAST(total AS VARCHAR) FROM c
  UNION ALL SELECT 'reportResultD.txt', 1, 'Result D: ' || CAST((SELECT count(*) FROM d) AS VARCHAR) || ' items'
  UNION ALL SELECT 'reportResultD.txt', 1 + row_number() OVER (ORDER BY site_id, week_year),
                   chr(9) || 'Site ' || CAST(site_id AS VARCHAR) || ', Week ' || week_range || ', ' || sign || '$' || CAST(abs(total) AS VARCHAR) FROM d
)
SELECT file, CAST(line_no AS BIGINT) AS line_no, text FROM lines
