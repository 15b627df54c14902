SELECT account_id, ts, CASE WHEN isodow(ts) = 6 THEN 'Sábado' ELSE 'Domingo' END AS day_name FROM silver WHERE isodow(ts) IN (6, 7)
