SELECT transaction_id, 'transaction_amount' AS column_name, transaction_amount AS value FROM bronze WHERE transaction_amount IS NOT NULL AND TRY_CAST(trim(transaction_amount) AS DECIMAL(10,2)) IS NULL
UNION
SELECT transaction_id, 'account_balance' AS column_name, account_balance AS value FROM bronze WHERE account_balance IS NOT NULL AND TRY_CAST(trim(account_balance) AS DECIMAL(15,2)) IS NULL
UNION
SELECT transaction_id, 'transaction_date' AS column_name, transaction_date AS value FROM bronze WHERE transaction_date IS NOT NULL AND NOT (regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
UNION
SELECT transaction_id, 'transaction_duration' AS column_name, transaction_duration AS value FROM bronze WHERE transaction_duration IS NOT NULL AND NOT COALESCE(TRY_CAST(trim(transaction_duration) AS DECIMAL(38,0)) BETWEEN 0 AND 2147483647, FALSE)
UNION
SELECT transaction_id, 'login_attempts' AS column_name, login_attempts AS value FROM bronze WHERE login_attempts IS NOT NULL AND NOT COALESCE(TRY_CAST(trim(login_attempts) AS DECIMAL(38,0)) BETWEEN 0 AND 2147483647, FALSE)
UNION
SELECT transaction_id, 'customer_age' AS column_name, customer_age AS value FROM bronze WHERE customer_age IS NOT NULL AND NOT COALESCE(TRY_CAST(trim(customer_age) AS DECIMAL(38,0)) BETWEEN 0 AND 255, FALSE)
UNION
SELECT transaction_id, 'transaction_id' AS column_name, transaction_id AS value FROM bronze WHERE transaction_id IS NOT NULL AND length(transaction_id) > 50
UNION
SELECT transaction_id, 'account_id' AS column_name, account_id AS value FROM bronze WHERE account_id IS NOT NULL AND length(account_id) > 50
UNION
SELECT transaction_id, 'merchant_id' AS column_name, merchant_id AS value FROM bronze WHERE merchant_id IS NOT NULL AND length(merchant_id) > 50
UNION
SELECT transaction_id, 'ip_address' AS column_name, ip_address AS value FROM bronze WHERE ip_address IS NOT NULL AND length(ip_address) > 50
UNION
SELECT transaction_id, 'customer_occupation' AS column_name, customer_occupation AS value FROM bronze WHERE customer_occupation IS NOT NULL AND length(customer_occupation) > 50
UNION
SELECT transaction_id, 'location' AS column_name, location AS value FROM bronze WHERE location IS NOT NULL AND length(location) > 100
UNION
SELECT transaction_id, 'transaction_type' AS column_name, transaction_type AS value FROM bronze WHERE transaction_type IS NOT NULL AND length(transaction_type) > 100
UNION
SELECT transaction_id, 'channel' AS column_name, channel AS value FROM bronze WHERE channel IS NOT NULL AND length(channel) > 30
