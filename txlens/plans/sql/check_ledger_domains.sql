SELECT 'ledger_customers' AS table_name, customer_id AS row_key, 'name' AS column_name, name AS value FROM ledger_customers WHERE length(name) > 100
UNION
SELECT 'ledger_customers' AS table_name, customer_id AS row_key, 'tax_id' AS column_name, tax_id AS value FROM ledger_customers WHERE length(tax_id) > 11
UNION
SELECT 'ledger_accounts' AS table_name, account_id AS row_key, 'status' AS column_name, status AS value FROM ledger_accounts WHERE length(status) > 45
UNION
SELECT 'ledger_accounts' AS table_name, account_id AS row_key, 'account_type' AS column_name, account_type AS value FROM ledger_accounts WHERE length(account_type) > 45
UNION
SELECT 'ledger_transfers' AS table_name, transfer_id AS row_key, 'transfer_type' AS column_name, transfer_type AS value FROM ledger_transfers WHERE length(transfer_type) > 45
UNION
SELECT 'ledger_transfers' AS table_name, transfer_id AS row_key, 'status' AS column_name, status AS value FROM ledger_transfers WHERE length(status) > 20
UNION
SELECT 'ledger_transfers' AS table_name, transfer_id AS row_key, 'description' AS column_name, description AS value FROM ledger_transfers WHERE length(description) > 45
