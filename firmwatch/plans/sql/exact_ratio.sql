-- Each row of comparisons(was_value, now_value) with otn_ch, worked out in whole numbers.
WITH millionths AS (
    SELECT *, (was_value::DECIMAL(38, 6) * 1000000)::HUGEINT AS base,
           (now_value::DECIMAL(38, 6) * 1000000)::HUGEINT - base AS move
    FROM comparisons
)
SELECT * EXCLUDE (base, move),
       (if(base = 0, 0, sign(move) * sign(base)
                        * ((20000 * abs(move) + abs(base)) // (2 * abs(nullif(base, 0))))
           )::DECIMAL(34, 0) * 0.0001)::DECIMAL(30, 4) AS otn_ch
FROM millionths
