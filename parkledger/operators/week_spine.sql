-- Weeks 1-52 with a zero total for every site that has an eligible visit.
SELECT s.site_id, CAST(w.week AS INTEGER) AS week_year, CAST(0 AS DECIMAL(18,2)) AS total
FROM (SELECT DISTINCT site_id FROM visits
  WHERE transaction_id IS NOT NULL AND site_id IS NOT NULL AND user_id IS NOT NULL
    AND vehicle_id IS NOT NULL AND payment_status IS NOT NULL AND entry_time IS NOT NULL
    AND lower(payment_status) = 'payment completed') s, range(1, 53) w(week)
