-- uses: trigger_history
SELECT trg_num, known.inn, known.dates, known.curator, known.trg_wasvalue, known.trg_nowvalue,
       known.effective_from AS known_since,
       CASE WHEN today.effective_from = known.effective_from THEN 'unchanged'
            WHEN today.is_deleted = 1 THEN 'withdrawn'
            WHEN today.trig = 0 THEN 'cleared'
            ELSE 'restated' END AS status
FROM trigger_history known JOIN trigger_history today USING (trg_num)
WHERE TIMESTAMP '2022-10-01' BETWEEN known.effective_from AND known.effective_to
  AND known.is_deleted = 0 AND known.trig = 1 AND today.effective_to = TIMESTAMP '2999-12-31'
