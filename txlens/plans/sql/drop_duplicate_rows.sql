SELECT DISTINCT transaction_id, account_id, merchant_id, device_id, transaction_amount, transaction_type, transaction_date, transaction_duration, channel, customer_age, customer_occupation, account_balance, previous_transaction_date, location, ip_address, login_attempts FROM raw
