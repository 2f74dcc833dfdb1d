WITH fixes AS (
    SELECT * FROM staging_fixes WHERE target = 'curator_snapshots'
), last_updates AS (
    SELECT * FROM fixes WHERE kind = 'update'
    QUALIFY row_number() OVER (PARTITION BY inn ORDER BY made_at DESC, fix_id DESC) = 1
)
SELECT s.inn, nullif(if(u.fix_id IS NULL, s.curator, u.curator), '') AS curator,
       nullif(department, '') AS department, nullif(other_dep, '') AS other_dep,
       coalesce(date_trunc('second', u.made_at), s.load_ts) AS update_date
FROM curator_snapshots s LEFT JOIN last_updates u ON u.inn = s.inn
WHERE s.load_ts = (SELECT max(load_ts) FROM curator_snapshots)
  AND NOT EXISTS (FROM fixes WHERE kind = 'delete' AND fixes.inn = s.inn)
