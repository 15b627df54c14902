SELECT channel, CAST(count(channel) AS BIGINT) AS tx_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount FROM silver GROUP BY channel ORDER BY total_amount DESC NULLS LAST
