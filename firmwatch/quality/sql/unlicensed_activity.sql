-- uses: live_companies, supervised_licenses
SELECT inn, trg_name, count(DISTINCT dates) AS date_count, min(dates) AS first_dates,
       max(dates) AS last_dates, max(clients) AS largest_count
FROM (SELECT * REPLACE (date_trunc('second', dates) AS dates) FROM client_counts) c
JOIN (VALUES ('Брокерская деятельность', 'Клиенты на БО', 'PT_BR'),
             ('Доверительное управление', 'Клиенты ДУ', 'PT_SC'),
             ('Депозитарная деятельность', 'Количество депонентов', 'PT_DP'))
     activities (bo_du_dep, trg_name, needed) USING (bo_du_dep)
WHERE inn IS NOT NULL AND dates IS NOT NULL AND clients > 0
  AND NOT EXISTS (FROM live_companies f JOIN supervised_licenses l USING (id)
                  WHERE f.inn = c.inn AND l.lic_type = needed
                    AND c.dates BETWEEN f.effective_from AND f.effective_to
                    AND c.dates BETWEEN l.effective_from AND l.effective_to)
GROUP BY inn, trg_name
