-- uses: trigger_flags, forms_in_force, live_companies
WITH cases AS (
    SELECT DISTINCT inn, date_trunc('month', dates)::DATE AS month
    FROM trigger_flags
    WHERE trg_name = 'Собственные средства' AND trig = 1
), details AS (
    SELECT DISTINCT id, form_id, line_id, value, date_trunc('second', dates) AS dates
    FROM own_funds
    SEMI JOIN forms_in_force USING (form_id)
    ANTI JOIN (FROM line_snapshots WHERE line_name = 'Размер собственных средств') USING (line_id)
    WHERE line_id IS NOT NULL
), sums AS (
    SELECT cases.inn, month, line_id,
           coalesce(sum(value) FILTER (date_diff('month', dates, month) = 1), 0) AS was_sum,
           coalesce(sum(value) FILTER (date_diff('month', dates, month) = 0), 0) AS now_sum,
           now_sum - was_sum AS change
    FROM details
    JOIN live_companies f ON f.id = details.id AND dates BETWEEN effective_from AND effective_to
    JOIN cases ON cases.inn = f.inn
    GROUP BY 1, 2, 3
)
SELECT inn, month,
       row_number() OVER (PARTITION BY inn, month ORDER BY abs(change) DESC, line_id)::INT AS place,
       line_id, was_sum, now_sum, change
FROM sums
WHERE change <> 0
QUALIFY place <= 3
