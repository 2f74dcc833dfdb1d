-- uses: reports_of_runs
WITH snapshots AS (
    SELECT trg_num AS key, run_ts AS load_ts,
           struct_pack(*COLUMNS(* EXCLUDE (trg_num, run_ts))) AS state
    FROM reports_of_runs
), loads AS (
    SELECT DISTINCT load_ts, load_ts AS starts FROM company_snapshots
)
SELECT key AS trg_num, state.*, effective_from, effective_to, is_deleted
FROM ($versions_of_snapshots)
