-- uses: trigger_report
SELECT row_number() OVER (
           ORDER BY trg_name, inn, dates, trg_num, period, trg_dep, department, curator, views,
                    name, sign, category, ed_izm, trg_wasvalue, trg_nowvalue, abs_ch, otn_ch,
                    diapazon, trig
       ) AS row_no, *
FROM trigger_report
