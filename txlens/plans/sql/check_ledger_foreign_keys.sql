SELECT DISTINCT 'ledger_accounts' AS table_name, 'customer_id' AS fk_column, account_id AS row_key, customer_id AS missing_value
FROM ledger_accounts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM ledger_customers WHERE customer_id IS NOT NULL)
UNION SELECT DISTINCT 'ledger_transfers', 'from_account_id', transfer_id, from_account_id
FROM ledger_transfers WHERE from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT account_id FROM ledger_accounts WHERE account_id IS NOT NULL)
UNION SELECT DISTINCT 'ledger_transfers', 'to_account_id', transfer_id, to_account_id
FROM ledger_transfers WHERE to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT account_id FROM ledger_accounts WHERE account_id IS NOT NULL)
