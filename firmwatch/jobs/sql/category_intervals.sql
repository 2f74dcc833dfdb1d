SELECT inn, category, effective_from,
       coalesce(lead(effective_from) OVER in_order - INTERVAL 1 SECOND, TIMESTAMP '2999-12-31')
           AS effective_to
FROM (SELECT inn, nullif(category, '') AS category, date_trunc('second', dates) AS effective_from,
             load_ts
      FROM categorization
      WHERE inn IS NOT NULL AND dates IS NOT NULL)
WINDOW in_order AS (PARTITION BY inn ORDER BY effective_from, load_ts, category NULLS FIRST)
