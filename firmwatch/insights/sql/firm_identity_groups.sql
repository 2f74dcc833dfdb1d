WITH RECURSIVE holdings AS (
    SELECT id, 'inn' AS kind, inn AS shared FROM company_snapshots WHERE id IS NOT NULL
    UNION
    SELECT id, 'license', lic_id FROM license_snapshots WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM holdings a JOIN holdings b USING (kind, shared)
), reached AS (
    SELECT id, id AS origin FROM holdings
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
