-- uses: sheet_cells, sheet_validation
WITH accepted AS (
    SELECT row_id, sheet, map(list(column_name), list(cell)) AS cell
    FROM sheet_cells JOIN sheet_validation USING (row_id, sheet)
    WHERE verdict = 'ok'
    GROUP BY ALL
)
SELECT row_id, sheet,
       cell['id']::DECIMAL(19, 0)::BIGINT AS id, cell['inn']::DECIMAL(19, 0)::BIGINT AS inn,
       cell['lic_id']::DECIMAL(19, 0)::BIGINT AS lic_id,
       cell['form_id']::DECIMAL(19, 0)::BIGINT AS form_id,
       cell['line_id']::DECIMAL(19, 0)::BIGINT AS line_id,
       cell['version']::DECIMAL(19, 0)::BIGINT AS version,
       round(cell['value']::DECIMAL(38, 20), 6)::DECIMAL(24, 6) AS value,
       round(cell['clients']::DECIMAL(38, 20), 6)::DECIMAL(24, 6) AS clients,
       cell['dates'][:19]::TIMESTAMP AS dates,
       cell['bo_du_dep'] AS bo_du_dep, cell['category'] AS category, cell['name'] AS name,
       cell['address'] AS address, cell['type'] AS type, cell['lic_type'] AS lic_type,
       cell['curator'] AS curator, cell['department'] AS department,
       cell['other_dep'] AS other_dep, cell['line_name'] AS line_name,
       if(sheet IN ('company_snapshots', 'license_snapshots', 'curator_snapshots',
                    'line_snapshots'),
          TIMESTAMP '2023-02-15 09:00:00', NULL) AS update_date
FROM accepted
