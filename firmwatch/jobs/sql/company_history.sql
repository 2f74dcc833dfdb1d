WITH snapshots AS (
    SELECT id AS key, load_ts,
           {inn: inn, name: nullif(name, ''), address: nullif(address, ''), type: nullif(type, '')}
               AS state
    FROM company_snapshots
)
SELECT key AS id, state.*, effective_from, effective_to, is_deleted FROM ($versions_of_register)
