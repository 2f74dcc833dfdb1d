-- uses: sheet_validation, staging_load
WITH listed (sheet, key, load_ts) AS (
    SELECT 'company_snapshots', id, load_ts FROM company_snapshots
    UNION ALL SELECT 'license_snapshots', lic_id, load_ts FROM license_snapshots
    UNION ALL SELECT 'curator_snapshots', inn, load_ts FROM curator_snapshots
    UNION ALL SELECT 'line_snapshots', line_id, load_ts FROM line_snapshots
    UNION ALL SELECT 'form_snapshots', form_id, load_ts FROM form_snapshots
    UNION ALL SELECT 'credit_org_snapshots', inn, load_ts FROM credit_org_snapshots
), known AS (
    SELECT DISTINCT sheet, key FROM listed QUALIFY load_ts = max(load_ts) OVER (PARTITION BY sheet)
), delivered AS (
    SELECT DISTINCT sheet, coalesce(lic_id, id, inn, form_id, line_id) AS key FROM staging_load
), sheets AS (
    SELECT unnest(['own_funds', 'required_funds', 'client_counts', 'categorization',
                   'company_snapshots', 'license_snapshots', 'curator_snapshots', 'line_snapshots',
                   'form_snapshots', 'credit_org_snapshots']) AS name
), counted AS (
    SELECT name,
           (SELECT count(*) FROM sheet_validation WHERE sheet = name AND verdict = 'ok') accepted,
           (SELECT count(*) FROM sheet_validation WHERE sheet = name AND verdict <> 'ok') rejected,
           (SELECT count(key) FROM known WHERE sheet = name) known_keys,
           (SELECT count(key) FROM (FROM known EXCEPT FROM delivered) WHERE sheet = name) lost_keys,
           (SELECT count(key) FROM (FROM delivered EXCEPT FROM known) WHERE sheet = name) new_keys
    FROM sheets
), judged AS (
    SELECT name AS sheet, accepted, rejected,
           if(name LIKE '%snapshots', COLUMNS('.*_keys'), NULL) AS "\0",
           CASE WHEN accepted + rejected = 0 THEN 'missing'
                WHEN 5 * rejected > accepted + rejected THEN 'unreadable'
                WHEN 5 * lost_keys > known_keys THEN 'shrunk'
                ELSE 'ok' END AS verdict
    FROM counted
)
SELECT *, bool_and(verdict = 'ok') OVER () AS released FROM judged
