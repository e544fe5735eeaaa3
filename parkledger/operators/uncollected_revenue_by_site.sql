-- Per site: collected and foregone revenue, foregone visits, free stays of ten minutes or more.
WITH complete AS (
  SELECT site_id, lower(payment_status) AS status, exit_time - entry_time AS stayed,
         COALESCE(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)), 0) AS amount
  FROM visits
  WHERE transaction_id IS NOT NULL AND site_id IS NOT NULL AND user_id IS NOT NULL
    AND vehicle_id IS NOT NULL AND payment_status IS NOT NULL AND entry_time IS NOT NULL
)
SELECT site_id,
       CAST(COALESCE(SUM(amount) FILTER (status = 'payment completed'), 0) AS DECIMAL(18,2)) AS collected,
       CAST(COALESCE(SUM(amount) FILTER (status = 'payment foregone'), 0) AS DECIMAL(18,2)) AS foregone,
       COUNT(*) FILTER (status = 'payment foregone') AS foregone_visits,
       COUNT(*) FILTER (status = 'payment not required' AND stayed >= INTERVAL 10 MINUTE) AS free_long_stays
FROM complete
GROUP BY site_id
