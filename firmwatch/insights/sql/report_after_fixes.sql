-- uses: client_fixes_applied
WITH delivered AS (
    SELECT trg_num, dates, trg_wasvalue, trg_nowvalue, otn_ch, trig
    FROM ($judged_changes) WHERE kind = 'clients'
), corrected AS (
    WITH client_counts AS (FROM client_fixes_applied)
    SELECT trg_num, dates, trg_wasvalue, trg_nowvalue, otn_ch, trig
    FROM ($judged_changes) WHERE kind = 'clients'
)
SELECT 'before' AS side, * FROM (FROM delivered EXCEPT FROM corrected)
UNION ALL
SELECT 'after', * FROM (FROM corrected EXCEPT FROM delivered)
