-- The cells of the rows that fit their sheet, each under its column's name, blanks as null.
SELECT row_id, sheet, position, column_name,
       if(cell IN ('', 'nan', 'NaT'), NULL, cell) AS cell
FROM (SELECT row_id, sheet, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell,
             unnest(columns) AS column_name
      FROM sheet_rows JOIN ($sheet_columns) USING (sheet)
      WHERE row_no <> 1 AND len(cells) = len(columns))
