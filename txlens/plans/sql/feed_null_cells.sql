SELECT CAST(COALESCE(sum(CAST(transaction_id IS NULL AS BIGINT) + CAST(account_id IS NULL AS BIGINT) + CAST(merchant_id IS NULL AS BIGINT) + CAST(device_id IS NULL AS BIGINT) + CAST(transaction_amount IS NULL AS BIGINT) + CAST(transaction_type IS NULL AS BIGINT) + CAST(transaction_date IS NULL AS BIGINT) + CAST(transaction_duration IS NULL AS BIGINT) + CAST(channel IS NULL AS BIGINT) + CAST(customer_age IS NULL AS BIGINT) + CAST(customer_occupation IS NULL AS BIGINT) + CAST(account_balance IS NULL AS BIGINT) + CAST(previous_transaction_date IS NULL AS BIGINT) + CAST(location IS NULL AS BIGINT) + CAST(ip_address IS NULL AS BIGINT) + CAST(login_attempts IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells FROM raw
