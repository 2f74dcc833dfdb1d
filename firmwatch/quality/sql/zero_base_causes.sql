-- uses: judged_changes, own_funds_indicator, required_funds_indicator, client_indicator
WITH filled_counts AS (
    SELECT DISTINCT inn, trg_name, date_trunc('second', dates) AS dates, true AS filled
    FROM client_counts
    JOIN (VALUES ('Брокерская деятельность', 'Клиенты на БО'),
                 ('Доверительное управление', 'Клиенты ДУ'),
                 ('Депозитарная деятельность', 'Количество депонентов'))
         activities (bo_du_dep, trg_name) USING (bo_du_dep)
    WHERE clients IS NOT NULL
), readings AS (
    SELECT inn, 'Собственные средства' AS trg_name, dates, value FROM own_funds_indicator
    UNION
    SELECT inn, 'РСС ниже норматива', dates, value FROM required_funds_indicator
    UNION
    SELECT inn, trg_name, dates, if(filled, value, NULL)
    FROM client_indicator LEFT JOIN filled_counts USING (inn, trg_name, dates)
), candidates AS (
    SELECT trg_num, j.dates, j.inn, j.trg_name, r.value, nullif(r.dates, j.dates) AS earlier,
           if(kind = 'minimum', r.dates = j.dates,
              abs(epoch(j.dates) - epoch(r.dates) - 29.5 * 86400) < 2.5 * 86400) AS is_base
    FROM judged_changes j
    LEFT JOIN readings r ON r.inn = j.inn AND r.trg_name = j.trg_name AND r.dates <= j.dates
    WHERE trig = 1 AND trg_wasvalue = 0
)
SELECT trg_num, dates, inn, trg_name,
       CASE WHEN inn IS NULL THEN 'no_tax_number'
            WHEN bool_or(is_base AND round(value, 2) = 0) THEN 'zero_reported'
            WHEN bool_or(is_base) THEN 'blank_reported'
            WHEN max(earlier) IS NULL THEN 'first_reading'
            WHEN date_diff('month', max(earlier), dates) <= 1 THEN 'shifted_date'
            ELSE 'missed_month' END AS cause,
       max(earlier) AS last_dates
FROM candidates
GROUP BY 1, 2, 3, 4
