-- uses: company_history, license_history, curator_history, line_history, trigger_history
WITH versions AS (
    SELECT 'company_history' AS history, COLUMNS('effective|is_deleted') FROM company_history
    UNION ALL SELECT 'license_history', COLUMNS('effective|is_deleted') FROM license_history
    UNION ALL SELECT 'curator_history', COLUMNS('effective|is_deleted') FROM curator_history
    UNION ALL SELECT 'line_history', COLUMNS('effective|is_deleted') FROM line_history
    UNION ALL SELECT 'trigger_history', COLUMNS('effective|is_deleted') FROM trigger_history
)
SELECT history, count(is_deleted) AS versions,
       count(*) FILTER (effective_to = '2999-12-31' AND is_deleted = 0) AS open_live,
       count(*) FILTER (effective_to = '2999-12-31' AND is_deleted = 1) AS open_tombstones,
       greatest(max(effective_from), (SELECT min(load_ts) FROM company_snapshots)) AS mark
FROM (VALUES ('company_history'), ('license_history'), ('curator_history'), ('line_history'),
             ('trigger_history')) names (history)
LEFT JOIN versions USING (history)
GROUP BY history
