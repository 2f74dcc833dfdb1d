-- uses: own_funds_indicator
SELECT n.dates, n.inn, n.name, w.dates AS prior_dates,
       coalesce(w.value, 0) AS was_value, coalesce(n.value, 0) AS now_value
FROM own_funds_indicator n
LEFT JOIN own_funds_indicator w
       ON w.inn = n.inn AND abs(epoch(n.dates) - epoch(w.dates) - 29.5 * 86400) < 2.5 * 86400
WHERE n.dates > TIMESTAMP '2021-12-31'
