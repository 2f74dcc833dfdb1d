-- uses: trigger_report, live_curators
SELECT r.curator, coalesce(today.curator, '-') AS new_curator, count(DISTINCT r.inn) AS firms,
       count(DISTINCT trg_num) AS trigger_count, max(dates) AS last_dates
FROM trigger_report r
LEFT JOIN live_curators today ON today.inn = r.inn AND today.effective_to = TIMESTAMP '2999-12-31'
WHERE trig = 1 AND r.curator <> '-'
  AND lower(nfc_normalize(replace(trim(r.curator, ' '), chr(160), ' ')))
   <> lower(nfc_normalize(replace(trim(new_curator, ' '), chr(160), ' ')))
GROUP BY 1, 2
