SELECT 'silver_accounts' AS table_name, account_id AS row_key, 'account_id' AS column_name FROM accounts WHERE account_id IS NULL
UNION
SELECT 'silver_accounts' AS table_name, account_id AS row_key, 'age' AS column_name FROM accounts WHERE age IS NULL
UNION
SELECT 'silver_accounts' AS table_name, account_id AS row_key, 'occupation' AS column_name FROM accounts WHERE occupation IS NULL
UNION
SELECT 'silver_transactions', transaction_id, 'transaction_id' FROM silver WHERE transaction_id IS NULL
UNION
SELECT 'silver_transactions', transaction_id, 'transaction_type' FROM silver WHERE transaction_type IS NULL
UNION
SELECT 'ledger_customers', CAST(customer_id AS VARCHAR), 'name' FROM ledger_customers WHERE name IS NULL
UNION
SELECT 'ledger_customers', CAST(customer_id AS VARCHAR), 'tax_id' FROM ledger_customers WHERE tax_id IS NULL
UNION
SELECT 'ledger_customers', CAST(customer_id AS VARCHAR), 'birth_date' FROM ledger_customers WHERE birth_date IS NULL
UNION
SELECT 'ledger_accounts', CAST(account_id AS VARCHAR), 'customer_id' FROM ledger_accounts WHERE customer_id IS NULL
UNION
SELECT 'ledger_transfers', CAST(transfer_id AS VARCHAR), 'amount' FROM ledger_transfers WHERE amount IS NULL
UNION
SELECT 'ledger_transfers', CAST(transfer_id AS VARCHAR), 'to_account_id' FROM ledger_transfers WHERE to_account_id IS NULL
UNION
SELECT 'ledger_transfers', CAST(transfer_id AS VARCHAR), 'from_account_id' FROM ledger_transfers WHERE from_account_id IS NULL
