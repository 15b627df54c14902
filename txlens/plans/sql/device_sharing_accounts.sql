SELECT device_id, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts, CAST(count(*) AS BIGINT) AS tx_rows,
  min(CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(transaction_date, '%Y-%m-%d %H:%M:%S') END) AS first_seen,
  max(CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(transaction_date, '%Y-%m-%d %H:%M:%S') END) AS last_seen
FROM bronze GROUP BY device_id HAVING count(DISTINCT account_id) >= 2
