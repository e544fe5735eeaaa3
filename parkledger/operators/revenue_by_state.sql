-- Collected revenue per US state of the site; sites without a sites row count as 'unknown'.
WITH per_site AS (
  SELECT site_id, SUM(COALESCE(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)), 0)) AS total
  FROM visits
  WHERE transaction_id IS NOT NULL AND site_id IS NOT NULL AND user_id IS NOT NULL
    AND vehicle_id IS NOT NULL AND payment_status IS NOT NULL AND entry_time IS NOT NULL
    AND lower(payment_status) = 'payment completed'
  GROUP BY site_id
),
states AS (SELECT site_id, max(state) AS state FROM sites WHERE site_id IS NOT NULL GROUP BY site_id)
SELECT COALESCE(s.state, 'unknown') AS state, CAST(count(*) AS BIGINT) AS sites,
       CAST(SUM(p.total) AS DECIMAL(18,2)) AS total
FROM per_site p LEFT JOIN states s USING (site_id)
GROUP BY COALESCE(s.state, 'unknown')
