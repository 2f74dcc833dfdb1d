-- uses: reports_of_runs, trigger_history
WITH runs AS (
    SELECT DISTINCT load_ts AS run_ts FROM company_snapshots
), counts AS (
    SELECT run_ts, month, row_count AS form_lines, if(outcome = 'kept', row_count, 0) AS kept_lines
    FROM runs, LATERAL (
        WITH own_funds AS (FROM own_funds WHERE load_ts <= run_ts),
             company_snapshots AS (FROM company_snapshots WHERE load_ts <= run_ts),
             license_snapshots AS (FROM license_snapshots WHERE load_ts <= run_ts),
             line_snapshots AS (FROM line_snapshots WHERE load_ts <= run_ts),
             form_snapshots AS (FROM form_snapshots WHERE load_ts <= run_ts),
             credit_org_snapshots AS (FROM credit_org_snapshots WHERE load_ts <= run_ts)
        SELECT * FROM ($funds_reconciliation)
    )
    UNION ALL BY NAME
    SELECT run_ts, date_trunc('month', dates)::DATE AS month, trg_num, inn, trig
    FROM reports_of_runs
    UNION ALL BY NAME
    SELECT run_ts, date_trunc('month', dates)::DATE AS month, 1 AS standing
    FROM runs JOIN trigger_history ON run_ts BETWEEN effective_from AND effective_to
    WHERE is_deleted = 0 AND trig = 1
)
SELECT run_ts, month, coalesce(sum(form_lines), 0)::BIGINT AS form_lines,
       coalesce(sum(kept_lines), 0)::BIGINT AS kept_lines, count(DISTINCT trg_num) AS checks,
       count(DISTINCT trg_num) FILTER (trig = 1) AS trigger_count,
       count(DISTINCT inn) FILTER (trig = 1) AS firms_triggered, count(standing) AS standing
FROM counts
GROUP BY run_ts, month
