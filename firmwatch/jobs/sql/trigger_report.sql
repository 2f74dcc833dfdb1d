-- uses: judged_changes, supervision_context
SELECT trg_num, j.dates, 'месяц' AS period,
       if(kind = 'clients' OR category = 'Крупные' OR department = 'ДИФР', '-', 'ВВГУ') AS trg_dep,
       department, curator, 'ПУРЦБ' AS views, j.inn, name, sign, category, trg_name, unit AS ed_izm,
       trg_wasvalue, trg_nowvalue, abs_ch, otn_ch, diapazon, trig,
       (SELECT max(load_ts) FROM company_snapshots) AS update_date
FROM judged_changes j
JOIN supervision_context s ON s.inn IS NOT DISTINCT FROM j.inn AND s.dates = j.dates
