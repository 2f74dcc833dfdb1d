-- uses: trigger_report
SELECT (grouping(month) + grouping(department) + grouping(trg_name))::INT AS level,
       month, department, trg_name,
       count(DISTINCT trg_num) AS checks,
       count(DISTINCT trg_num) FILTER (trig = 1) AS trigger_count,
       count(DISTINCT inn) AS firms, count(DISTINCT inn) FILTER (trig = 1) AS firms_triggered
FROM (SELECT *, date_trunc('month', dates)::DATE AS month FROM trigger_report)
GROUP BY ROLLUP (month, department, trg_name)
HAVING checks > 0
