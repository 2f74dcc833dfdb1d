WITH snapshots AS (
    SELECT inn AS key, load_ts,
           {curator: nullif(curator, ''), department: nullif(department, ''),
            other_dep: nullif(other_dep, '')} AS state
    FROM curator_snapshots
)
SELECT key AS inn, state.*, effective_from, effective_to, is_deleted FROM ($versions_of_register)
