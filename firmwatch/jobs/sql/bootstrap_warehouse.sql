-- uses: trigger_history
SELECT * REPLACE (TIMESTAMP '2999-12-31' AS effective_to)
FROM trigger_history
WHERE effective_from = (SELECT min(load_ts) FROM company_snapshots)
