SELECT account_id, CAST(count(*) AS BIGINT) AS tx_count, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS active_days
FROM silver GROUP BY account_id
