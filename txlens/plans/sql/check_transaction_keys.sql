SELECT transaction_id, CAST(count(*) AS BIGINT) AS rows FROM typed GROUP BY transaction_id HAVING transaction_id IS NULL OR count(*) > 1
