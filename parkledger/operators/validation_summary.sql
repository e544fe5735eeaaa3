-- Rows breaking each rule, plus all rows read.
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
SELECT rule, CAST(n AS BIGINT) AS violating_rows FROM (
  SELECT 'missing_required' AS rule, count(*) FILTER (WHERE r_missing) AS n FROM checked
  UNION ALL SELECT 'unknown_status', count(*) FILTER (WHERE r_unknown) FROM checked
  UNION ALL SELECT 'duplicate_id', count(*) FILTER (WHERE r_dup) FROM checked
  UNION ALL SELECT 'price_without_exit', count(*) FILTER (WHERE r_pwe) FROM checked
  UNION ALL SELECT 'rows_read', count(*) FROM checked
)
