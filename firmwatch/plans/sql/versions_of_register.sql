-- The history of snapshots(key, state, load_ts), with the first load backdated.
WITH loads AS (
    SELECT load_ts, if(load_ts = min(load_ts) OVER (), TIMESTAMP '1900-12-31', load_ts) AS starts
    FROM (SELECT DISTINCT load_ts FROM snapshots)
)
SELECT * FROM ($versions_of_snapshots)
