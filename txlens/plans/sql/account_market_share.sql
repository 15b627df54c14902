WITH per_account AS (SELECT account_id, sum(total_amount) AS total_amount FROM account_city GROUP BY account_id)
SELECT account_id, CAST(total_amount AS DECIMAL(20,2)) AS total_amount,
  CASE WHEN (SELECT sum(total_amount) FROM per_account) > 0 THEN CAST(((2 * CAST(total_amount * 100 AS HUGEINT) * 10000 + CAST((SELECT sum(total_amount) FROM per_account) * 100 AS HUGEINT)) // (2 * CAST((SELECT sum(total_amount) FROM per_account) * 100 AS HUGEINT))) // 100 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(total_amount * 100 AS HUGEINT) * 10000 + CAST((SELECT sum(total_amount) FROM per_account) * 100 AS HUGEINT)) // (2 * CAST((SELECT sum(total_amount) FROM per_account) * 100 AS HUGEINT))) % 100 AS VARCHAR), 2, '0') || '%' END AS market_share
FROM per_account
