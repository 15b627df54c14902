WITH per_id AS (
  SELECT transaction_id,
         bool_or(label = 'SUSPEITO') AS r_s, bool_or(label = 'Teste de Cartão') AS r_c, bool_or(label = 'Alto Valor') AS r_h,
         bool_or(off_hours) AS r_o, bool_or(burst) AS r_b, bool_or(short_interval) AS r_i
  FROM risk_flags GROUP BY transaction_id
), hits AS (
  SELECT 'SUSPEITO' AS rule, transaction_id FROM per_id WHERE r_s
  UNION ALL SELECT 'Teste de Cartão', transaction_id FROM per_id WHERE r_c
  UNION ALL SELECT 'Alto Valor', transaction_id FROM per_id WHERE r_h
  UNION ALL SELECT 'off_hours', transaction_id FROM per_id WHERE r_o
  UNION ALL SELECT 'burst', transaction_id FROM per_id WHERE r_b
  UNION ALL SELECT 'short_interval', transaction_id FROM per_id WHERE r_i
  UNION ALL SELECT 'any', transaction_id FROM per_id WHERE COALESCE(r_s, FALSE) OR COALESCE(r_c, FALSE) OR COALESCE(r_h, FALSE) OR r_o OR r_b OR r_i
), rules(rule) AS (VALUES ('SUSPEITO'), ('Teste de Cartão'), ('Alto Valor'), ('off_hours'), ('burst'), ('short_interval'), ('any'))
SELECT r.rule,
       CAST(count(h.transaction_id) AS BIGINT) AS flagged,
       CAST(count(l.is_fraud) AS BIGINT) AS with_outcome,
       CAST(count(*) FILTER (WHERE l.is_fraud = 1) AS BIGINT) AS confirmed,
       CASE WHEN count(l.is_fraud) > 0 THEN CAST(count(*) FILTER (WHERE l.is_fraud = 1) AS DOUBLE) / count(l.is_fraud) END AS precision
FROM rules AS r LEFT JOIN hits AS h ON h.rule = r.rule LEFT JOIN case_labels AS l ON l.transaction_id = h.transaction_id
GROUP BY r.rule
