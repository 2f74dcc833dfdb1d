WITH counts AS (
    SELECT * REPLACE (nullif(bo_du_dep, '') AS bo_du_dep, date_trunc('second', dates) AS dates)
    FROM client_counts
), fixes AS (
    SELECT * REPLACE (date_trunc('second', dates) AS dates)
    FROM staging_fixes WHERE target = 'client_counts'
), last_updates AS (
    SELECT * FROM fixes WHERE kind = 'update'
    QUALIFY row_number() OVER (PARTITION BY inn, bo_du_dep, dates
                               ORDER BY made_at DESC, fix_id DESC) = 1
)
SELECT inn, bo_du_dep, if(fix_id IS NULL, kept.clients, last_updates.clients) AS clients,
       dates, load_ts, fix_id
FROM (FROM counts ANTI JOIN (FROM fixes WHERE kind = 'delete') USING (inn, bo_du_dep, dates)) kept
LEFT JOIN last_updates USING (inn, bo_du_dep, dates)
