-- uses: indicator_changes, live_curators, category_intervals, current_credit_orgs
SELECT r.inn, r.dates,
       coalesce(u.department, u.other_dep, 'ДИФР') AS department,
       coalesce(u.curator, '-') AS curator,
       coalesce(g.category, 'Малые') AS category,
       if(k.inn IS NULL, 'НФО', 'КО') AS sign
FROM (SELECT DISTINCT inn, dates FROM indicator_changes) r
LEFT JOIN live_curators u ON u.inn = r.inn AND dates BETWEEN u.effective_from AND u.effective_to
LEFT JOIN category_intervals g
       ON g.inn = r.inn AND dates BETWEEN g.effective_from AND g.effective_to
LEFT JOIN current_credit_orgs k ON k.inn = r.inn
