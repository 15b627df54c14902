SELECT transaction_id, account_id, amount, merchant_id, transaction_type, ts, duration, channel, location_id
FROM silver_ordered
WHERE secs < 32400 OR secs > 57600 OR isodow(ts) IN (6, 7) OR CAST(ts AS DATE) IN (DATE '2022-12-25', DATE '2022-12-26')
