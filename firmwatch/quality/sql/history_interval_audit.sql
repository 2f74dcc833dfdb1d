-- uses: history_close_all_versions, category_intervals
WITH intervals AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, effective_to < effective_from AS is_inverted
    FROM (SELECT 'history_close_all_versions' AS source, lic_id AS key_value,
                 effective_from, effective_to
          FROM history_close_all_versions
          UNION ALL
          SELECT 'category_intervals', inn, effective_from, effective_to FROM category_intervals)
)
SELECT source, key_value, count(*) AS versions,
       count(*) FILTER (effective_to = TIMESTAMP '2999-12-31') AS open_versions,
       count(*) FILTER (is_inverted) AS inverted,
       sum((SELECT count(*) FROM intervals b
            WHERE b.source = a.source AND b.key_value = a.key_value AND b.row_no < a.row_no
              AND greatest(a.effective_from, b.effective_from)
                  <= least(a.effective_to, b.effective_to)))::BIGINT AS overlapping_pairs
FROM intervals a
GROUP BY source, key_value
HAVING open_versions <> 1 OR inverted > 0 OR overlapping_pairs > 0
