SELECT inn, bo_du_dep, date_trunc('second', dates) AS dates, count(*) AS row_count,
       sum(coalesce(clients, 0)) AS plain_sum, sum(DISTINCT coalesce(clients, 0)) AS distinct_sum,
       plain_sum - distinct_sum AS lost
FROM client_counts
WHERE inn IS NOT NULL AND dates IS NOT NULL
  AND bo_du_dep IN ('Брокерская деятельность', 'Доверительное управление',
                    'Депозитарная деятельность')
GROUP BY 1, 2, 3
HAVING lost <> 0
