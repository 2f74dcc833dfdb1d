WITH totals AS (
    SELECT l_suppkey, last_day(l_shipdate) AS month_end,
           sum(round(l_extendedprice::VARCHAR::DECIMAL(38, 25), 2))::DECIMAL(24, 2) AS total
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND abs(l_extendedprice) < 1e12
    GROUP BY ALL
), comparisons AS (
    SELECT n.l_suppkey, n.month_end, coalesce(w.total, 0) AS was_value, n.total AS now_value
    FROM totals n
    LEFT JOIN totals w ON w.l_suppkey = n.l_suppkey AND last_day(w.month_end + 1) = n.month_end
)
SELECT *,
       [0.4, 0.35, 0.3, 0.4, 0.25, 0.2][
           1 + len([above FOR above IN [50000, 100000, 350000, 1000000, 7000000]
                    IF above < greatest(was_value, now_value)])]::DECIMAL(4, 2) AS threshold,
       (was_value = 0 OR abs(otn_ch) >= threshold)::INT AS trig
FROM ($exact_ratio)
