WITH totals AS (SELECT account_id, sum(amount) AS total_amount FROM silver GROUP BY account_id),
mean AS (SELECT CASE WHEN count(total_amount) > 0 THEN CAST(CAST((2 * CAST(sum(total_amount) * 100 AS HUGEINT) + count(total_amount)) // (2 * count(total_amount)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS mean_total FROM totals)
SELECT account_id, CAST(total_amount AS DECIMAL(20,2)) AS total_amount, CAST(mean_total AS DECIMAL(21,2)) AS mean_total
FROM totals, mean WHERE total_amount > mean_total ORDER BY total_amount DESC
