WITH snapshots AS (
    SELECT line_id AS key, load_ts, {line_name: nullif(line_name, '')} AS state FROM line_snapshots
)
SELECT key AS line_id, state.*, effective_from, effective_to, is_deleted
FROM ($versions_of_register)
