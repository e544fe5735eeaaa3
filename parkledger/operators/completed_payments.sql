-- Visits whose payment was collected: status equal to 'payment completed' ignoring case only.
SELECT * FROM visits WHERE lower(payment_status) = 'payment completed'
