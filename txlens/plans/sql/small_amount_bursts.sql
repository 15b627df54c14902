SELECT account_id, transaction_id, ts, amount, block_start, avg_amount, CAST(frame_ids AS BIGINT) AS tx_count, CAST(span_hours AS BIGINT) AS span_hours, status FROM burst_status
