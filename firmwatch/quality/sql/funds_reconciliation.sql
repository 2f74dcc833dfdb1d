-- uses: tested_own_funds
SELECT date_trunc('month', dates)::DATE AS month,
       ['no_date', 'no_firm', 'no_license', 'form_not_in_force', 'other_line', 'excluded', 'kept'][
           list_position([dates IS NOT NULL, registered, licensed, in_force, is_total, included,
                          false], false)] AS outcome,
       count(*) AS row_count, count(DISTINCT id) AS firms, sum(value) AS value_sum
FROM tested_own_funds
GROUP BY ALL
