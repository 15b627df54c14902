WITH c AS (SELECT channel, count(*) AS tx_count FROM silver GROUP BY channel)
SELECT channel, CAST(tx_count AS BIGINT) AS tx_count, CASE WHEN (SELECT sum(tx_count) FROM c) > 0 THEN CAST(((2 * CAST(tx_count * 100 AS HUGEINT) * 10000 + CAST((SELECT sum(tx_count) FROM c) * 100 AS HUGEINT)) // (2 * CAST((SELECT sum(tx_count) FROM c) * 100 AS HUGEINT))) // 100 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(tx_count * 100 AS HUGEINT) * 10000 + CAST((SELECT sum(tx_count) FROM c) * 100 AS HUGEINT)) // (2 * CAST((SELECT sum(tx_count) FROM c) * 100 AS HUGEINT))) % 100 AS VARCHAR), 2, '0') || '%' END AS percentage FROM c
