WITH snapshots AS (
    SELECT lic_id AS key, load_ts, {id: id, lic_type: nullif(lic_type, '')} AS state
    FROM license_snapshots
)
SELECT key AS lic_id, state.*, effective_from, effective_to, is_deleted FROM ($versions_of_register)
