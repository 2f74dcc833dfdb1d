-- The history of snapshots(key, state, load_ts) over loads(load_ts, starts).
WITH every_load AS (
    SELECT known.key, loads.load_ts, loads.starts,
           count(DISTINCT snapshots.state) AS variants, any_value(snapshots.state) AS state
    FROM (SELECT key, min(load_ts) AS since FROM snapshots WHERE key IS NOT NULL GROUP BY key) known
    JOIN loads ON loads.load_ts >= known.since
    LEFT JOIN snapshots ON snapshots.key = known.key AND snapshots.load_ts = loads.load_ts
    GROUP BY ALL
), compared AS (
    SELECT *, lag(state) OVER (PARTITION BY key ORDER BY load_ts) AS last_state
    FROM every_load
    WHERE variants <= 1
)
SELECT key, coalesce(state, last_state) AS state, starts AS effective_from,
       coalesce(lead(starts) OVER (PARTITION BY key ORDER BY load_ts) - INTERVAL 1 SECOND,
                TIMESTAMP '2999-12-31') AS effective_to,
       (state IS NULL)::INT AS is_deleted
FROM compared
WHERE state IS DISTINCT FROM last_state
