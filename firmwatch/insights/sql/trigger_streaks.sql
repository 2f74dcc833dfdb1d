-- uses: trigger_flags
WITH RECURSIVE months AS (
    SELECT inn, trg_name, date_trunc('month', dates)::DATE AS month,
           max(abs(abs_ch)) FILTER (trig = 1) AS change
    FROM trigger_flags
    WHERE inn IS NOT NULL
    GROUP BY ALL
), raised AS (
    SELECT *, (month - INTERVAL 1 MONTH)::DATE AS month_before FROM months WHERE change IS NOT NULL
), grown AS (
    SELECT inn, trg_name, month AS first_month, month, change
    FROM raised r
    WHERE NOT EXISTS (FROM raised e
                      WHERE e.inn = r.inn AND e.trg_name = r.trg_name AND e.month = r.month_before)
    UNION ALL
    SELECT g.inn, g.trg_name, first_month, r.month, r.change
    FROM grown g
    JOIN raised r ON r.inn = g.inn AND r.trg_name = g.trg_name AND r.month_before = g.month
), streaks AS (
    SELECT inn, trg_name, first_month, max(month) AS last_month, count(*)::INT AS months,
           max(change) AS largest_change
    FROM grown
    GROUP BY ALL
)
SELECT *, EXISTS (FROM months m
                  WHERE m.inn = s.inn AND m.trg_name = s.trg_name
                    AND m.month = last_month + INTERVAL 1 MONTH) AS recovered
FROM streaks s
WHERE s.months >= 2
