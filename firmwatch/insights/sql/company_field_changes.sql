-- uses: live_companies
WITH compared AS (
    SELECT id, effective_from AS changed_at, [inn::VARCHAR, name, address, type] AS fields,
           lag([inn::VARCHAR, name, address, type]) OVER in_order AS old_fields,
           lag(effective_to) OVER in_order + INTERVAL 1 SECOND < effective_from AS after_absence
    FROM live_companies
    WINDOW in_order AS (PARTITION BY id ORDER BY effective_from)
)
SELECT *
FROM (SELECT id, changed_at, unnest(['inn', 'name', 'address', 'type']) AS field,
             unnest(old_fields) AS old_value, unnest(fields) AS new_value, after_absence
      FROM compared
      WHERE old_fields IS NOT NULL)
WHERE old_value IS DISTINCT FROM new_value
