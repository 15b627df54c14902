SELECT tax_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM ledger_customers WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING count(DISTINCT customer_id) > 1
