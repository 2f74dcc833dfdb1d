-- uses: trigger_history
SELECT n.effective_from AS run_ts, n.trg_name,
       count(*) FILTER (w.trg_num IS NULL) AS added,
       count(*) FILTER (w.is_deleted + n.is_deleted = 0) AS restated,
       count(*) FILTER (n.is_deleted = 1) AS withdrawn,
       count(*) FILTER (w.is_deleted = 1) AS returned,
       count(*) FILTER (w.is_deleted + n.is_deleted = 0 AND n.trig > w.trig) AS raised,
       count(*) FILTER (w.is_deleted + n.is_deleted = 0 AND n.trig < w.trig) AS cleared,
       count(*) FILTER (w.is_deleted + n.is_deleted = 0
                        AND [n.trg_wasvalue, n.trg_nowvalue] <> [w.trg_wasvalue, w.trg_nowvalue])
           AS figures_changed
FROM trigger_history n
LEFT JOIN trigger_history w
       ON w.trg_num = n.trg_num AND w.effective_to = n.effective_from - INTERVAL 1 SECOND
GROUP BY ALL
