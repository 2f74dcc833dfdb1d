-- uses: trigger_report
WITH monthly AS (
    SELECT date_trunc('month', dates)::DATE AS month, department, curator,
           count(DISTINCT inn) AS firms, count(DISTINCT trg_num) FILTER (trig = 1) AS trigger_count,
           count(DISTINCT trg_num) FILTER (trig = 1 AND trg_dep = 'ВВГУ') AS referred
    FROM trigger_report
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month, department ORDER BY trigger_count DESC)::INT AS place,
       sum(trigger_count) OVER (PARTITION BY department, curator, year(month)
                                ORDER BY month)::BIGINT AS year_to_date
FROM monthly
