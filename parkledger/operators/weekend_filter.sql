-- Eligible visits entering on Saturday or Sunday of the UTC calendar, with their ISO day.
SELECT *, CAST(isodow(timezone('UTC', entry_time)) AS INTEGER) AS iso_day
FROM visits
  WHERE transaction_id IS NOT NULL AND site_id IS NOT NULL AND user_id IS NOT NULL
    AND vehicle_id IS NOT NULL AND payment_status IS NOT NULL AND entry_time IS NOT NULL
    AND lower(payment_status) = 'payment completed'
  AND isodow(timezone('UTC', entry_time)) IN (6, 7)
