-- uses: trigger_history
SELECT trg_num, dates, inn, department, curator, trg_name, trg_wasvalue, trg_nowvalue, otn_ch,
       effective_from
FROM trigger_history
WHERE effective_to = TIMESTAMP '2999-12-31' AND is_deleted = 0 AND trig = 1
