-- uses: client_indicator
SELECT n.dates, n.inn, n.name, n.trg_name, w.dates AS prior_dates,
       coalesce(w.value, 0) AS was_value, n.value AS now_value
FROM client_indicator n
LEFT JOIN client_indicator w
       ON w.inn = n.inn AND w.trg_name = n.trg_name
      AND abs(epoch(n.dates) - epoch(w.dates) - 29.5 * 86400) < 2.5 * 86400
WHERE n.dates > TIMESTAMP '2021-12-31'
