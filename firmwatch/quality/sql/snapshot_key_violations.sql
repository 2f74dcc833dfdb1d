WITH keyed AS (
    SELECT 'company_snapshots' AS source, load_ts, id AS key_value,
           [inn::VARCHAR, name, address, type] AS fields
    FROM company_snapshots
    UNION ALL
    SELECT 'license_snapshots', load_ts, lic_id, [id::VARCHAR, lic_type] FROM license_snapshots
    UNION ALL
    SELECT 'curator_snapshots', load_ts, inn, [curator, department, other_dep]
    FROM curator_snapshots
    UNION ALL
    SELECT 'line_snapshots', load_ts, line_id, [line_name] FROM line_snapshots
    UNION ALL
    SELECT 'form_snapshots', load_ts, form_id, [version::VARCHAR] FROM form_snapshots
), counted AS (
    SELECT source, load_ts, key_value, count(*) AS row_count,
           count(DISTINCT [coalesce(field, '') FOR field IN fields]) AS variants
    FROM keyed
    GROUP BY ALL
)
SELECT source, load_ts, key_value,
       if(key_value IS NULL, 'null_key', if(variants > 1, 'conflict', 'repeat')) AS problem,
       row_count, variants
FROM counted
WHERE key_value IS NULL OR row_count > 1
