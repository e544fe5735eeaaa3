-- Accounts that entered and what they paid, per month of first entry and month of entry.
WITH versions AS (
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, price,
         loaded_at AS version_at, 0 AS rank, NULL::BIGINT AS update_id, false AS deleted
  FROM visits
  UNION ALL
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, price,
         updated_at, 1, update_id, lower(op) = 'delete'
  FROM visit_updates
),
latest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY version_at DESC, rank DESC, update_id DESC) = 1
),
entries AS (
  SELECT user_id, CAST(date_trunc('month', timezone('UTC', entry_time)) AS DATE) AS month,
         CASE WHEN site_id IS NOT NULL AND vehicle_id IS NOT NULL AND lower(payment_status) = 'payment completed'
              THEN CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) END AS amount
  FROM latest WHERE NOT deleted AND user_id IS NOT NULL AND entry_time IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort FROM entries GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_accounts FROM cohorts GROUP BY cohort)
SELECT cohort, month, cohort_accounts, count(DISTINCT user_id) AS accounts,
       CAST(COALESCE(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
FROM entries JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_accounts
