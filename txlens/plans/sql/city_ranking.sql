SELECT city, CAST(total_amount AS DECIMAL(20,2)) AS total_amount, CAST(rank() OVER (ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS ranking
FROM (SELECT l.city, sum(s.amount) AS total_amount FROM silver AS s JOIN locations AS l ON l.location_id = s.location_id GROUP BY l.city) AS c
ORDER BY ranking
