-- uses: total_lines
WITH forms AS (
    SELECT id, form_id, max(date_trunc('second', dates)) AS dates,
           min(value) FILTER (EXISTS (
               FROM total_lines t WHERE t.line_id = o.line_id
                AND date_trunc('second', o.dates) BETWEEN t.effective_from AND t.effective_to
           )) AS total,
           (SELECT max(value) FROM required_funds r WHERE r.id = o.id AND r.form_id = o.form_id)
               AS minimum
    FROM own_funds o
    GROUP BY id, form_id
), pairs AS (
    SELECT DISTINCT fresh.id, link.form_id, replaced_form_id, fresh.dates,
           former.total AS old_total, fresh.total AS new_total,
           coalesce(fresh.total, 0) - coalesce(former.total, 0) AS change,
           coalesce(fresh.minimum, former.minimum) AS minimum
    FROM form_replacements link
    JOIN forms fresh ON fresh.form_id = link.form_id
    JOIN forms former ON former.form_id = replaced_form_id AND former.id = fresh.id
    WHERE link.form_id <> replaced_form_id
)
SELECT *, coalesce(['still_covered', 'lifted', 'fell_short', 'still_short'][
           1 + (round(coalesce(old_total, 0), 2) < round(minimum, 2))::INT
           + 2 * (round(coalesce(new_total, 0), 2) < round(minimum, 2))::INT], 'no_minimum')
           AS outcome
FROM pairs
