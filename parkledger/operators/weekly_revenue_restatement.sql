-- Weekly revenue per site as known when the week closed and as known now: each visit's last version by either time.
WITH candidates AS (
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, price,
         loaded_at AS version_at, 0 AS rank, CAST(NULL AS BIGINT) AS update_id, false AS deleted
  FROM visits
  UNION ALL
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, price,
         updated_at, 1, update_id, lower(op) = 'delete'
  FROM visit_updates
),
closes AS (
  SELECT DISTINCT transaction_id, date_trunc('week', timezone('UTC', entry_time)) + INTERVAL 7 DAY AS week_close
  FROM candidates WHERE transaction_id IS NOT NULL AND entry_time IS NOT NULL
),
states AS (
  SELECT 'close' AS state, w.week_close, c.*
  FROM closes w JOIN candidates c
    ON c.transaction_id = w.transaction_id AND timezone('UTC', c.version_at) <= w.week_close
  UNION ALL
  SELECT 'now', NULL, c.* FROM candidates c WHERE transaction_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state, week_close, transaction_id
                               ORDER BY version_at DESC, rank DESC, update_id DESC NULLS LAST) AS pick
  FROM states
),
eligible AS (
  SELECT state, site_id, CAST(isoyear(timezone('UTC', entry_time)) AS INTEGER) AS iso_year,
         CAST(weekofyear(timezone('UTC', entry_time)) AS INTEGER) AS iso_week,
         COALESCE(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)), 0) AS amount
  FROM ranked
  WHERE pick = 1 AND NOT deleted AND site_id IS NOT NULL AND user_id IS NOT NULL AND vehicle_id IS NOT NULL
    AND entry_time IS NOT NULL AND lower(payment_status) = 'payment completed'
    AND (state = 'now' OR date_trunc('week', timezone('UTC', entry_time)) + INTERVAL 7 DAY = week_close)
),
totals AS (
  SELECT site_id, iso_year, iso_week,
         CAST(COALESCE(SUM(amount) FILTER (state = 'close'), 0) AS DECIMAL(18,2)) AS at_close,
         CAST(COALESCE(SUM(amount) FILTER (state = 'now'), 0) AS DECIMAL(18,2)) AS latest
  FROM eligible GROUP BY site_id, iso_year, iso_week
)
SELECT *, CAST(latest - at_close AS DECIMAL(18,2)) AS change FROM totals
