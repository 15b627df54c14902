SELECT f.account_id,
  CAST(count(*) AS BIGINT) AS tx_count,
  CAST(count(*) FILTER (WHERE label = 'SUSPEITO') AS BIGINT) AS suspicious,
  CAST(count(*) FILTER (WHERE label = 'Teste de Cartão') AS BIGINT) AS card_test,
  CAST(count(*) FILTER (WHERE label = 'Alto Valor') AS BIGINT) AS high_value,
  CAST(count(*) FILTER (WHERE off_hours) AS BIGINT) AS off_hours,
  CAST(count(*) FILTER (WHERE burst) AS BIGINT) AS bursts,
  CAST(count(*) FILTER (WHERE short_interval) AS BIGINT) AS short_intervals,
  COALESCE(bool_or(a.balance < 0), FALSE) AS negative_balance
FROM risk_flags AS f LEFT JOIN accounts AS a ON a.account_id = f.account_id
GROUP BY f.account_id
