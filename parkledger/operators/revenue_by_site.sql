-- Report A: collected revenue per site; prices rounded to cents from their shortest text.
SELECT site_id,
       CAST(SUM(COALESCE(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS total
FROM visits
WHERE transaction_id IS NOT NULL AND site_id IS NOT NULL AND user_id IS NOT NULL
  AND vehicle_id IS NOT NULL AND payment_status IS NOT NULL AND entry_time IS NOT NULL
  AND lower(payment_status) = 'payment completed'
GROUP BY site_id
