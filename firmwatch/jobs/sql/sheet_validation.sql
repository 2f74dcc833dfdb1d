-- uses: sheet_cells, sheet_columns
WITH checked AS (
    SELECT row_id, bool_or(position = 1 AND cell IS NULL) AS lacks_key,
           min(position) FILTER (NOT CASE
               WHEN column_name IN ('id', 'inn', 'lic_id', 'form_id', 'line_id', 'version')
               THEN regexp_full_match(cell, '-?\d{1,18}(\.0)?')
               WHEN column_name IN ('value', 'clients')
               THEN regexp_full_match(cell, '-?\d{1,17}(\.\d{1,20})?')
               WHEN column_name = 'dates' AND cell IS NOT NULL
               THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,20})?')
                    AND try_cast(cell[:19] AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM cell[:19]
           END)::INT AS bad_position
    FROM sheet_cells
    GROUP BY row_id
)
SELECT row_id, sheet,
       CASE WHEN columns IS NULL THEN 'unknown_sheet'
            WHEN lacks_key IS NULL THEN 'bad_width'
            WHEN bad_position IS NOT NULL THEN 'bad_cell'
            WHEN lacks_key THEN 'null_key'
            ELSE 'ok' END AS verdict,
       bad_position
FROM sheet_rows LEFT JOIN sheet_columns USING (sheet) LEFT JOIN checked USING (row_id)
WHERE row_no <> 1
