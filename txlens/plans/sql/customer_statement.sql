SELECT c.name AS customer,
  COALESCE(a.account_type, 'N/A') AS account_type,
  COALESCE(strftime(t.ts, '%Y-%m-%d %H:%M:%S'), 'N/A') AS ts,
  COALESCE(t.amount, CAST(0 AS DECIMAL(10,2))) AS amount,
  COALESCE(t.status, 'N/A') AS status
FROM ledger_customers AS c
LEFT JOIN ledger_accounts AS a ON a.customer_id = c.customer_id
LEFT JOIN ledger_transfers AS t ON t.from_account_id = a.account_id
ORDER BY t.ts DESC NULLS LAST
