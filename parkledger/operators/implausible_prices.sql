-- Paid visits priced over 5 times, or under a fifth of, the median of stays as long at the same site.
WITH versions AS (
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price,
         loaded_at AS version_at, 0 AS rank, NULL::BIGINT AS update_id, false AS deleted
  FROM visits
  UNION ALL
  SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price,
         updated_at, 1, update_id, lower(op) = 'delete'
  FROM visit_updates
),
latest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY version_at DESC, rank DESC, update_id DESC) = 1
),
stays AS (
  SELECT transaction_id, site_id, CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price,
         (epoch_us(exit_time) - epoch_us(entry_time) + 3599999999) // 3600000000 AS hours
  FROM latest
  WHERE NOT deleted AND site_id IS NOT NULL AND user_id IS NOT NULL AND vehicle_id IS NOT NULL
    AND lower(payment_status) = 'payment completed' AND price IS NOT NULL AND exit_time > entry_time
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY site_id, hours) AS "similar",
         row_number() OVER (PARTITION BY site_id, hours ORDER BY price) AS place
  FROM stays
),
usual AS (SELECT site_id, hours, "similar", price AS usual_price FROM ranked WHERE place = ("similar" + 1) // 2)
SELECT transaction_id, site_id, hours, s.price, usual_price, "similar"
FROM stays s JOIN usual USING (site_id, hours)
WHERE s.price > 5 * usual_price OR 5 * s.price < usual_price
