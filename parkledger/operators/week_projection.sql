-- One (site, ISO week, amount) row per eligible visit; a null price is 0.
SELECT site_id,
       CAST(weekofyear(timezone('UTC', entry_time)) AS INTEGER) AS week_year,
       COALESCE(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)), 0) AS total
FROM visits
  WHERE transaction_id IS NOT NULL AND site_id IS NOT NULL AND user_id IS NOT NULL
    AND vehicle_id IS NOT NULL AND payment_status IS NOT NULL AND entry_time IS NOT NULL
    AND lower(payment_status) = 'payment completed'
