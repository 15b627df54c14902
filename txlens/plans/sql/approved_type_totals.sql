SELECT transaction_type, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount, 'Aprovada' AS status FROM silver GROUP BY transaction_type HAVING sum(amount) > 0
