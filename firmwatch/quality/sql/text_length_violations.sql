WITH texts (source, column_name, key_value, allowed, text, load_ts) AS (
    SELECT 'company_snapshots', 'name', id, 50, name, load_ts FROM company_snapshots
    UNION ALL
    SELECT 'company_snapshots', 'address', id, 500, address, load_ts FROM company_snapshots
    UNION ALL
    SELECT 'company_snapshots', 'type', id, 50, type, load_ts FROM company_snapshots
    UNION ALL
    SELECT 'curator_snapshots', 'curator', inn, 1000, curator, load_ts FROM curator_snapshots
    UNION ALL
    SELECT 'curator_snapshots', 'department', inn, 500, department, load_ts FROM curator_snapshots
    UNION ALL
    SELECT 'curator_snapshots', 'other_dep', inn, 500, other_dep, load_ts FROM curator_snapshots
    UNION ALL
    SELECT 'license_snapshots', 'lic_type', lic_id, 100, lic_type, load_ts FROM license_snapshots
    UNION ALL
    SELECT 'line_snapshots', 'line_name', line_id, 3000, line_name, load_ts FROM line_snapshots
    UNION ALL
    SELECT 'categorization', 'category', inn, 50, category, load_ts FROM categorization
    UNION ALL
    SELECT 'client_counts', 'bo_du_dep', inn, 100, bo_du_dep, load_ts FROM client_counts
)
SELECT source, column_name, key_value, allowed, count(*) AS row_count,
       max(length(text))::INT AS longest, min(load_ts) AS first_load_ts
FROM texts
WHERE length(text) > allowed
GROUP BY ALL
