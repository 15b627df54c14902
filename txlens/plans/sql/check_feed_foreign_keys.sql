SELECT DISTINCT transaction_id, 'account_id' AS fk_column, account_id AS missing_value
FROM silver WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION
SELECT DISTINCT transaction_id, 'location_id' AS fk_column, CAST(location_id AS VARCHAR) AS missing_value
FROM silver WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations)
