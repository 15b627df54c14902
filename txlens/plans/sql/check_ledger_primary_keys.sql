SELECT 'ledger_customers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS rows FROM ledger_customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL SELECT 'ledger_accounts', account_id, CAST(count(*) AS BIGINT) FROM ledger_accounts GROUP BY account_id HAVING account_id IS NULL OR count(*) > 1
UNION ALL SELECT 'ledger_transfers', transfer_id, CAST(count(*) AS BIGINT) FROM ledger_transfers GROUP BY transfer_id HAVING transfer_id IS NULL OR count(*) > 1
