-- uses: category_intervals
WITH marked AS (
    SELECT *, lag([category]) OVER (PARTITION BY inn ORDER BY effective_from)
                  IS DISTINCT FROM [category] AS starts
    FROM category_intervals
    WHERE effective_from <= effective_to
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY inn ORDER BY effective_from)::INT AS spell_no
    FROM marked
)
SELECT inn, spell_no, category,
       lag(category) OVER (PARTITION BY inn ORDER BY spell_no) AS previous_category,
       min(effective_from) AS effective_from, max(effective_to) AS effective_to, count(*) AS ratings
FROM numbered
GROUP BY inn, spell_no, category
