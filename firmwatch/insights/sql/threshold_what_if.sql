-- uses: judged_changes
SELECT trg_num, dates, trg_wasvalue, trg_nowvalue, otn_ch,
       if(kind = 'funds', 'middle_band', 'zero_base') AS amendment, trig,
       CASE WHEN kind = 'funds' AND maximum > 350000000 AND maximum <= 1000000000
            THEN trg_wasvalue = 0 OR abs(otn_ch) >= 0.28
            WHEN kind = 'clients' AND trg_wasvalue = 0 THEN abs(abs_ch) >= 10 END::INT AS new_trig
FROM judged_changes
WHERE new_trig <> trig
