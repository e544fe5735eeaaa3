-- Most stays present at one instant per site and UTC day. A peak is first reached on an arrival or at midnight.
WITH candidates AS (
  SELECT transaction_id, site_id, entry_time, exit_time,
         loaded_at AS version_at, 0 AS rank, CAST(NULL AS BIGINT) AS update_id, false AS deleted
  FROM visits
  UNION ALL
  SELECT transaction_id, site_id, entry_time, exit_time, updated_at, 1, update_id, lower(op) = 'delete'
  FROM visit_updates
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY version_at DESC, rank DESC, update_id DESC NULLS LAST) AS pick
  FROM candidates WHERE transaction_id IS NOT NULL
),
stays AS (
  SELECT site_id, timezone('UTC', entry_time) AS arrived, timezone('UTC', exit_time) AS departed FROM ranked
  WHERE pick = 1 AND NOT deleted AND site_id IS NOT NULL AND exit_time > entry_time
),
instants AS (
  SELECT site_id, arrived AS instant FROM stays
  UNION
  SELECT site_id, unnest(range(date_trunc('day', arrived) + INTERVAL 1 DAY, departed, INTERVAL 1 DAY)) FROM stays
),
counted AS (
  SELECT i.site_id, i.instant, COUNT(*) AS present
  FROM instants i JOIN stays s ON s.site_id = i.site_id AND s.arrived <= i.instant AND i.instant < s.departed
  GROUP BY i.site_id, i.instant
),
ranked_instants AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, CAST(instant AS DATE) ORDER BY present DESC, instant) AS pick
  FROM counted
)
SELECT r.site_id, CAST(r.instant AS DATE) AS day, r.present AS peak, timezone('UTC', r.instant) AS peak_at, s.capacity
FROM ranked_instants r LEFT JOIN sites s ON s.site_id = r.site_id
WHERE r.pick = 1
