WITH delivered AS (
    SELECT *, load_ts = max(load_ts) OVER () AS is_latest FROM company_snapshots
), stored AS (
    WITH company_snapshots AS (SELECT * FROM delivered WHERE NOT is_latest)
    SELECT id, [inn::VARCHAR, name, address, type] AS fields, is_deleted
    FROM ($company_history)
    WHERE effective_to = TIMESTAMP '2999-12-31'
), latest AS (
    SELECT id, list(DISTINCT [inn::VARCHAR, nullif(name, ''), nullif(address, ''),
                              nullif(type, '')]) AS variants
    FROM delivered
    WHERE is_latest AND id IS NOT NULL
    GROUP BY id
)
SELECT id,
       CASE WHEN variants IS NULL THEN if(is_deleted = 1, 'absent', 'gone')
            WHEN len(variants) > 1 THEN 'conflict'
            WHEN is_deleted IS NULL THEN 'new'
            WHEN is_deleted = 1 THEN 'returned'
            WHEN variants[1] IS DISTINCT FROM fields THEN 'changed'
            ELSE 'same' END AS change
FROM latest FULL JOIN stored USING (id)
