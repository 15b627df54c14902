WITH c AS (SELECT isodow(ts) - 1 AS weekday, count(*) AS n FROM silver WHERE ts IS NOT NULL GROUP BY weekday),
d AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(COALESCE(c.n, 0) AS BIGINT) AS tx_count FROM range(7) AS r(w) LEFT JOIN c ON c.weekday = r.w)
SELECT weekday, tx_count, CASE WHEN (SELECT sum(tx_count) FROM d) > 0 THEN CAST(((2 * CAST(tx_count * 100 AS HUGEINT) * 10000 + CAST((SELECT sum(tx_count) FROM d) * 100 AS HUGEINT)) // (2 * CAST((SELECT sum(tx_count) FROM d) * 100 AS HUGEINT))) // 100 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(tx_count * 100 AS HUGEINT) * 10000 + CAST((SELECT sum(tx_count) FROM d) * 100 AS HUGEINT)) // (2 * CAST((SELECT sum(tx_count) FROM d) * 100 AS HUGEINT))) % 100 AS VARCHAR), 2, '0') || '%' END AS percentage FROM d ORDER BY weekday
