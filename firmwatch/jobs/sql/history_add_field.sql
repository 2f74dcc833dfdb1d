WITH company_snapshots AS (
    SELECT * REPLACE (if(load_ts >= TIMESTAMP '2022-10-01', address, NULL) AS address)
    FROM company_snapshots
)
SELECT * FROM ($company_history)
