-- uses: judged_changes
SELECT trg_num, dates, inn, name, trg_name, trg_wasvalue, trg_nowvalue, abs_ch, otn_ch,
       diapazon, trig
FROM judged_changes
