-- uses: supervised_licenses
WITH starts AS (
    SELECT DISTINCT id, effective_from AS covered_from
    FROM supervised_licenses l
    WHERE NOT EXISTS (FROM supervised_licenses e
                      WHERE e.id = l.id AND l.effective_from - INTERVAL 1 SECOND
                                            BETWEEN e.effective_from AND e.effective_to)
), periods AS (
    SELECT l.id, covered_from, max(effective_to) AS covered_to, count(DISTINCT lic_id) AS licenses
    FROM supervised_licenses l
    ASOF JOIN starts ON starts.id = l.id AND l.effective_from >= covered_from
    GROUP BY ALL
)
SELECT *, date_diff('second', lag(covered_to) OVER (PARTITION BY id ORDER BY covered_from),
                    covered_from) - 1 AS lapse_seconds
FROM periods
