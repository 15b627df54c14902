SELECT transaction_id, account_id, merchant_id, device_id, transaction_amount, transaction_type, transaction_date, transaction_duration, channel, customer_age, customer_occupation, account_balance, previous_transaction_date, location, ip_address, login_attempts FROM raw WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND merchant_id IS NOT NULL AND device_id IS NOT NULL AND transaction_amount IS NOT NULL AND transaction_type IS NOT NULL AND transaction_date IS NOT NULL AND transaction_duration IS NOT NULL AND channel IS NOT NULL AND customer_age IS NOT NULL AND customer_occupation IS NOT NULL AND account_balance IS NOT NULL AND previous_transaction_date IS NOT NULL AND location IS NOT NULL AND ip_address IS NOT NULL AND login_attempts IS NOT NULL
