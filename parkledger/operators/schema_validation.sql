-- Every visit row with the names of the rules it breaks, in rule order.
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY transaction_id) AS id_rows FROM visits
),
checked AS (
  SELECT *,
    (transaction_id IS NULL OR site_id IS NULL OR user_id IS NULL OR vehicle_id IS NULL
     OR payment_status IS NULL OR entry_time IS NULL) AS r_missing,
    (payment_status IS NOT NULL AND lower(payment_status) NOT IN
       ('payment completed', 'payment foregone', 'payment not required')) AS r_unknown,
    (transaction_id IS NOT NULL AND id_rows >= 2) AS r_dup,
    (price IS NOT NULL AND exit_time IS NULL) AS r_pwe
  FROM counted
)
SELECT transaction_id, site_id, user_id, vehicle_id, payment_status, entry_time, exit_time, price,
       utc_offset_min, loaded_at,
       list_filter([CASE WHEN r_missing THEN 'missing_required' END,
                    CASE WHEN r_unknown THEN 'unknown_status' END,
                    CASE WHEN r_dup THEN 'duplicate_id' END,
                    CASE WHEN r_pwe THEN 'price_without_exit' END], lambda x: x IS NOT NULL) AS violations,
       r_missing AS set_aside
FROM checked
