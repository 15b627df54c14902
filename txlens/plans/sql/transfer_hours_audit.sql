SELECT * FROM ledger_transfers
WHERE hour(ts) * 3600 + minute(ts) * 60 + second(ts) < 32400 OR hour(ts) * 3600 + minute(ts) * 60 + second(ts) > 57600
   OR isodow(ts) IN (6, 7) OR CAST(ts AS DATE) IN (DATE '2022-12-25', DATE '2022-12-26')
