-- Eligible visits, those without a price and those without an exit, per site.
SELECT site_id, CAST(count(*) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_price,
       CAST(count(*) FILTER (WHERE exit_time IS NULL) AS BIGINT) AS still_parked
FROM visits
  WHERE transaction_id IS NOT NULL AND site_id IS NOT NULL AND user_id IS NOT NULL
    AND vehicle_id IS NOT NULL AND payment_status IS NOT NULL AND entry_time IS NOT NULL
    AND lower(payment_status) = 'payment completed'
GROUP BY site_id
