-- All runs see the corrected curator list; only the corrected run sees the corrected counts.
WITH corrected_run AS (
    SELECT min(load_ts)
    FROM (SELECT DISTINCT load_ts FROM company_snapshots ORDER BY 1 DESC LIMIT 2)
), corrected_list AS (
    WITH curator_snapshots AS (FROM curator_snapshots WHERE load_ts = (FROM corrected_run))
    SELECT * EXCLUDE (update_date), (FROM corrected_run) AS load_ts FROM ($curator_fixes_applied)
    UNION ALL BY NAME
    SELECT DISTINCT load_ts FROM curator_snapshots
), corrected_counts AS (
    SELECT * EXCLUDE (fix_id) FROM ($client_fixes_applied)
), reports AS (
    WITH curator_snapshots AS (
        FROM curator_snapshots WHERE load_ts <> (FROM corrected_run) UNION ALL FROM corrected_list
    )
    FROM ($reports_of_runs) WHERE run_ts <> (FROM corrected_run)
    UNION ALL
    FROM (WITH client_counts AS (FROM corrected_counts) FROM ($reports_of_runs))
    WHERE run_ts = (FROM corrected_run)
), snapshots AS (
    SELECT trg_num AS key, run_ts AS load_ts,
           struct_pack(*COLUMNS(* EXCLUDE (trg_num, run_ts))) AS state
    FROM reports
), loads AS (
    SELECT DISTINCT load_ts, load_ts AS starts FROM company_snapshots
)
SELECT key AS trg_num, state.*, effective_from, effective_to, is_deleted
FROM ($versions_of_snapshots)
