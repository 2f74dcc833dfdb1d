-- The report of each run, over the ten tables cut to what had been loaded by then.
SELECT runs.run_ts, report.* EXCLUDE (update_date)
FROM (SELECT DISTINCT load_ts AS run_ts FROM company_snapshots) runs,
LATERAL (
    WITH own_funds AS (FROM own_funds WHERE load_ts <= run_ts),
         required_funds AS (FROM required_funds WHERE load_ts <= run_ts),
         client_counts AS (FROM client_counts WHERE load_ts <= run_ts),
         categorization AS (FROM categorization WHERE load_ts <= run_ts),
         company_snapshots AS (FROM company_snapshots WHERE load_ts <= run_ts),
         license_snapshots AS (FROM license_snapshots WHERE load_ts <= run_ts),
         curator_snapshots AS (FROM curator_snapshots WHERE load_ts <= run_ts),
         line_snapshots AS (FROM line_snapshots WHERE load_ts <= run_ts),
         form_snapshots AS (FROM form_snapshots WHERE load_ts <= run_ts),
         credit_org_snapshots AS (FROM credit_org_snapshots WHERE load_ts <= run_ts)
    SELECT * FROM ($trigger_report)
) report
