-- uses: judged_changes
SELECT trg_num, dates, inn, name, trg_wasvalue, trg_nowvalue, otn_ch, diapazon
FROM judged_changes
WHERE kind = 'funds' AND trig = 1
