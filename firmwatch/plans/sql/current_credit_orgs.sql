SELECT DISTINCT inn
FROM credit_org_snapshots
WHERE inn IS NOT NULL AND load_ts = (SELECT max(load_ts) FROM credit_org_snapshots)
