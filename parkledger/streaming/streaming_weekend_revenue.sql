-- Final state of the stream: equal to the batch result over everything landed.
-- Report B: revenue per site from visits entering on a Saturday or Sunday of the UTC calendar.
SELECT site_id,
       CAST(SUM(COALESCE(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS total
FROM visits
WHERE transaction_id IS NOT NULL AND site_id IS NOT NULL AND user_id IS NOT NULL
  AND vehicle_id IS NOT NULL AND payment_status IS NOT NULL AND entry_time IS NOT NULL
  AND lower(payment_status) = 'payment completed'
  AND isodow(timezone('UTC', entry_time)) IN (6, 7)
GROUP BY site_id
