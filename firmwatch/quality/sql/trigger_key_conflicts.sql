-- uses: trigger_flags
SELECT trg_num, count(*) AS row_count, count(DISTINCT dates) AS date_count,
       count(DISTINCT [name]) AS name_count, count(DISTINCT trg_wasvalue) AS was_count,
       count(DISTINCT trg_nowvalue) AS now_count, count(DISTINCT trig) = 2 AS flags_disagree
FROM trigger_flags
GROUP BY trg_num
HAVING row_count > 1
