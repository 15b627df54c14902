SELECT CAST(CASE grouping(month, city, channel) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       month, city, channel, CAST(count(*) AS BIGINT) AS tx_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM (SELECT strftime(s.ts, '%Y-%m') AS month, l.city, s.channel, s.amount FROM silver AS s JOIN locations AS l ON l.location_id = s.location_id) AS b
GROUP BY ROLLUP (month, city, channel)
