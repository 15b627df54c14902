SELECT city, CAST(CASE WHEN count(s.amount) > 0 THEN CAST(CAST((2 * CAST(sum(s.amount) * 100 AS HUGEINT) + count(s.amount)) // (2 * count(s.amount)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS DECIMAL(11,2)) AS avg_ticket
FROM silver AS s JOIN locations AS l ON l.location_id = s.location_id GROUP BY city ORDER BY avg_ticket DESC NULLS LAST
