SELECT id, form_id, line_id, value, date_trunc('second', dates) AS dates,
       min(load_ts) AS first_load_ts, count(*) AS copies
FROM own_funds
WHERE id IS NOT NULL AND form_id IS NOT NULL AND line_id IS NOT NULL AND dates IS NOT NULL
GROUP BY ALL
