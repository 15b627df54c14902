SELECT a.account_id, a.login_attempts, s.amount, strftime(s.ts, '%H:%M:%S') AS time_of_day, s.transaction_type,
  CASE WHEN a.login_attempts > 1 AND s.secs BETWEEN 57600 AND 67800 AND s.amount > 200.00 THEN 'SUSPEITO'
       WHEN a.login_attempts > 2 AND s.amount < 60.00 THEN 'Teste de Cartão'
       WHEN s.amount > 10000 THEN 'Alto Valor'
       ELSE 'Regular' END AS status
FROM silver_ordered AS s JOIN accounts AS a ON a.account_id = s.account_id
ORDER BY s.ts DESC NULLS LAST
