SELECT account_id, balance FROM accounts WHERE balance < 0
