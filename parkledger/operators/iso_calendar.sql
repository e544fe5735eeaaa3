-- ISO week and ISO day of every visit's entry on the UTC clock.
SELECT transaction_id, site_id, entry_time,
       CAST(weekofyear(timezone('UTC', entry_time)) AS INTEGER) AS iso_week,
       CAST(isodow(timezone('UTC', entry_time)) AS INTEGER) AS iso_day
FROM visits
