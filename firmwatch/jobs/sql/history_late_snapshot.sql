WITH complete AS ($curator_history), incomplete AS (
    WITH curator_snapshots AS (
        SELECT * FROM curator_snapshots QUALIFY dense_rank() OVER (ORDER BY load_ts DESC) <> 2
    )
    SELECT * FROM ($curator_history)
)
SELECT 'before' AS side, * FROM (FROM incomplete EXCEPT FROM complete)
UNION ALL
SELECT 'after', * FROM (FROM complete EXCEPT FROM incomplete)
