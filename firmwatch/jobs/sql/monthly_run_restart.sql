WITH runs AS (
    SELECT list(DISTINCT load_ts ORDER BY load_ts DESC) AS latest_first FROM company_snapshots
), unfinished AS (
    WITH last_run AS (SELECT latest_first[2] FROM runs) SELECT * FROM ($history_status_after_run)
), finished AS (
    WITH last_run AS (SELECT latest_first[1] FROM runs) SELECT * FROM ($history_status_after_run)
)
SELECT 'stopped' AS stage, * FROM unfinished
UNION ALL
SELECT unnest(['resumed', 'repeated']), * FROM finished
