SELECT transaction_id, account_id, ts, amount, label, off_hours, burst, short_interval FROM risk_flags
