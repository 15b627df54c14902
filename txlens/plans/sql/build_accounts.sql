SELECT account_id, login_attempts, age, occupation, balance FROM accounts
