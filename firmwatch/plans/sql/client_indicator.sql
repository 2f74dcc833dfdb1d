-- uses: live_companies, supervised_licenses
SELECT c.dates, trg_name, c.inn, f.name,
       sum(DISTINCT coalesce(clients, 0))::DECIMAL(24, 6) AS value
FROM (SELECT * REPLACE (date_trunc('second', dates) AS dates) FROM client_counts) c
JOIN (VALUES ('Брокерская деятельность', 'Клиенты на БО'),
             ('Доверительное управление', 'Клиенты ДУ'),
             ('Депозитарная деятельность', 'Количество депонентов'))
     activities (bo_du_dep, trg_name) USING (bo_du_dep)
JOIN live_companies f ON f.inn = c.inn AND c.dates BETWEEN f.effective_from AND f.effective_to
WHERE EXISTS (FROM supervised_licenses l
              WHERE l.id = f.id AND l.serves_clients
                AND c.dates BETWEEN l.effective_from AND l.effective_to)
GROUP BY ALL
