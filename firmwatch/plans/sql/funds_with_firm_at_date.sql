-- uses: live_companies, live_curators, category_intervals
SELECT o.id, o.form_id, o.line_id, o.value, o.dates, f.id IS NOT NULL AS registered,
       f.inn, f.name, u.curator, g.category
FROM (SELECT * REPLACE (date_trunc('second', dates) AS dates) FROM own_funds) o
LEFT JOIN live_companies f ON f.id = o.id AND dates BETWEEN f.effective_from AND f.effective_to
LEFT JOIN live_curators u ON u.inn = f.inn AND dates BETWEEN u.effective_from AND u.effective_to
LEFT JOIN category_intervals g
       ON g.inn = f.inn AND dates BETWEEN g.effective_from AND g.effective_to
