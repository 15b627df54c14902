SELECT CAST(count(*) FILTER (WHERE TRY_CAST(trim(transaction_amount) AS DECIMAL(38,10)) < 0) AS BIGINT) AS negative_amounts FROM raw
