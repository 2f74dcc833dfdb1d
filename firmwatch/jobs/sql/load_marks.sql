-- uses: company_history, license_history, curator_history, line_history
WITH loads AS (
    SELECT source, load_ts, count(*) AS rows_read, min(load_ts) OVER (PARTITION BY source) AS first
    FROM (SELECT 'company_snapshots' AS source, load_ts FROM company_snapshots
          UNION ALL SELECT 'license_snapshots', load_ts FROM license_snapshots
          UNION ALL SELECT 'curator_snapshots', load_ts FROM curator_snapshots
          UNION ALL SELECT 'line_snapshots', load_ts FROM line_snapshots)
    GROUP BY source, load_ts
), versions AS (
    SELECT *, lag(is_deleted) OVER (PARTITION BY source, key ORDER BY effective_from) AS was_deleted
    FROM (SELECT 'company_snapshots' AS source, id AS key, COLUMNS('effective|is_deleted')
          FROM company_history
          UNION ALL
          SELECT 'license_snapshots', lic_id, COLUMNS('effective|is_deleted') FROM license_history
          UNION ALL
          SELECT 'curator_snapshots', inn, COLUMNS('effective|is_deleted') FROM curator_history
          UNION ALL
          SELECT 'line_snapshots', line_id, COLUMNS('effective|is_deleted') FROM line_history)
), known AS (
    SELECT l.*, v.* EXCLUDE (source), greatest(v.effective_from, l.first) = l.load_ts AS opened
    FROM loads l LEFT JOIN versions v ON v.source = l.source AND v.effective_from <= l.load_ts
)
SELECT source, load_ts, rows_read,
       count(key) FILTER (opened AND was_deleted IS NULL) AS new_keys,
       count(key) FILTER (opened AND was_deleted = 0 AND is_deleted = 0) AS changed_keys,
       count(key) FILTER (opened AND is_deleted = 1) AS gone_keys,
       count(key) FILTER (opened AND was_deleted = 1) AS returned_keys,
       count(key) FILTER (effective_to >= load_ts AND is_deleted = 0) AS live_keys,
       max(greatest(effective_from, first)) AS mark
FROM known
GROUP BY ALL
