-- The status of the histories over the ten tables cut to the one time in last_run.
WITH own_funds AS (FROM own_funds WHERE load_ts <= (FROM last_run)),
     required_funds AS (FROM required_funds WHERE load_ts <= (FROM last_run)),
     client_counts AS (FROM client_counts WHERE load_ts <= (FROM last_run)),
     categorization AS (FROM categorization WHERE load_ts <= (FROM last_run)),
     company_snapshots AS (FROM company_snapshots WHERE load_ts <= (FROM last_run)),
     license_snapshots AS (FROM license_snapshots WHERE load_ts <= (FROM last_run)),
     curator_snapshots AS (FROM curator_snapshots WHERE load_ts <= (FROM last_run)),
     line_snapshots AS (FROM line_snapshots WHERE load_ts <= (FROM last_run)),
     form_snapshots AS (FROM form_snapshots WHERE load_ts <= (FROM last_run)),
     credit_org_snapshots AS (FROM credit_org_snapshots WHERE load_ts <= (FROM last_run))
SELECT * FROM ($history_status)
