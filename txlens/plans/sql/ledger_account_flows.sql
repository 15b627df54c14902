WITH t AS (SELECT DISTINCT * FROM ledger_transfers),
ids AS (SELECT DISTINCT account_id FROM ledger_accounts),
sent AS (SELECT from_account_id AS account_id, count(*) AS n, sum(amount) AS s FROM t GROUP BY from_account_id),
recv AS (SELECT to_account_id AS account_id, count(*) AS n, sum(amount) AS s FROM t GROUP BY to_account_id)
SELECT i.account_id,
  CAST(COALESCE(sent.n, 0) AS BIGINT) AS sent_count, CAST(COALESCE(sent.s, 0) AS DECIMAL(20,2)) AS sent_amount,
  CAST(COALESCE(recv.n, 0) AS BIGINT) AS received_count, CAST(COALESCE(recv.s, 0) AS DECIMAL(20,2)) AS received_amount
FROM ids AS i LEFT JOIN sent ON sent.account_id = i.account_id LEFT JOIN recv ON recv.account_id = i.account_id
