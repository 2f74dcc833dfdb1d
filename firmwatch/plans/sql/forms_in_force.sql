SELECT DISTINCT form_id
FROM form_snapshots
WHERE version = 0 AND load_ts = (SELECT max(load_ts) FROM form_snapshots)
