WITH pointing AS (
    UNPIVOT (
        SELECT 'own_funds' AS source, load_ts, id, form_id, line_id FROM own_funds
        UNION ALL BY NAME
        SELECT 'required_funds' AS source, load_ts, id, form_id, line_id FROM required_funds
        UNION ALL BY NAME SELECT 'license_snapshots' AS source, load_ts, id FROM license_snapshots
        UNION ALL BY NAME SELECT 'client_counts' AS source, load_ts, inn FROM client_counts
        UNION ALL BY NAME SELECT 'categorization' AS source, load_ts, inn FROM categorization
        UNION ALL BY NAME SELECT 'curator_snapshots' AS source, load_ts, inn FROM curator_snapshots
        UNION ALL BY NAME
        SELECT 'credit_org_snapshots' AS source, load_ts, inn FROM credit_org_snapshots
    ) ON id, form_id, line_id, inn INTO NAME column_name VALUE missing_value
), listed (column_name, missing_value) AS (
    SELECT 'id', id FROM company_snapshots
    UNION SELECT 'inn', inn FROM company_snapshots
    UNION SELECT 'form_id', form_id FROM form_snapshots
    UNION SELECT 'line_id', line_id FROM line_snapshots
)
SELECT source, column_name, missing_value, count(*) AS row_count, min(load_ts) AS first_load_ts
FROM pointing ANTI JOIN listed USING (column_name, missing_value)
GROUP BY ALL
