-- uses: trigger_flags
WITH cards AS (
    SELECT inn, date_trunc('month', dates)::DATE AS month,
           max(trig) FILTER (trg_name = 'РСС ниже норматива') AS below_minimum,
           max(trig) FILTER (trg_name = 'Собственные средства') AS funds,
           max(trig) FILTER (trg_name = 'Клиенты на БО') AS brokerage,
           max(trig) FILTER (trg_name = 'Клиенты ДУ') AS trust,
           max(trig) FILTER (trg_name = 'Количество депонентов') AS depositors,
           count(DISTINCT trg_name) FILTER (trig = 1)::INT AS raised
    FROM trigger_flags
    WHERE inn IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(raised) OVER (PARTITION BY inn ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING)::INT
              AS raised_3m
FROM cards
