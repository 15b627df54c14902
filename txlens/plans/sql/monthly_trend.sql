WITH m AS (SELECT strftime(ts, '%Y-%m') AS month, sum(amount) AS volume, count(*) AS tx_count FROM silver GROUP BY month)
SELECT month, CAST(volume AS DECIMAL(20,2)) AS volume, CAST(tx_count AS BIGINT) AS tx_count,
       CAST(lag(volume) OVER (ORDER BY month ASC NULLS FIRST) AS DECIMAL(20,2)) AS previous_volume
FROM m ORDER BY month ASC NULLS FIRST
