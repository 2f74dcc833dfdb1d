-- uses: live_companies, license_history, live_curators, category_intervals
SELECT f.id, f.inn, f.name, f.type,
       coalesce((SELECT list_sort(list(DISTINCT l.lic_type))
                 FROM license_history l
                 WHERE l.id = f.id AND l.is_deleted = 0 AND l.lic_type IS NOT NULL
                   AND f.moment BETWEEN l.effective_from AND l.effective_to), []) AS licenses,
       u.curator, u.department, g.category
FROM (SELECT *, TIMESTAMP '2022-09-30' AS moment FROM live_companies) f
LEFT JOIN live_curators u ON u.inn = f.inn AND moment BETWEEN u.effective_from AND u.effective_to
LEFT JOIN category_intervals g
       ON g.inn = f.inn AND moment BETWEEN g.effective_from AND g.effective_to
WHERE moment BETWEEN f.effective_from AND f.effective_to
