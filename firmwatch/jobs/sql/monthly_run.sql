-- uses: trigger_history
SELECT *, CASE (SELECT max(load_ts) FROM company_snapshots)
          WHEN effective_from THEN 'opened'
          WHEN effective_to + INTERVAL 1 SECOND THEN 'closed' END AS action
FROM trigger_history
WHERE action IS NOT NULL
