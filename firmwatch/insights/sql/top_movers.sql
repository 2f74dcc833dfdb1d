-- uses: trigger_flags
WITH moves AS (
    SELECT date_trunc('month', dates)::DATE AS month, trg_name,
           if(abs_ch > 0, 'up', 'down') AS direction, inn, arg_max(abs_ch, abs(abs_ch)) AS largest
    FROM trigger_flags
    WHERE trig = 1 AND inn IS NOT NULL AND trg_wasvalue <> 0 AND abs_ch <> 0
    GROUP BY ALL
)
SELECT month, trg_name, direction,
       row_number() OVER (PARTITION BY month, trg_name, direction
                          ORDER BY abs(largest) DESC, inn)::INT AS place,
       inn, largest AS abs_ch
FROM moves
QUALIFY place <= 10
