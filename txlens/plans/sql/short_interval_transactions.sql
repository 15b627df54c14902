SELECT account_id, amount, transaction_id, ts, CAST(tx_count AS BIGINT) AS tx_count, CAST(gap_minutes AS BIGINT) AS gap_minutes FROM short_interval ORDER BY account_id, ts DESC
