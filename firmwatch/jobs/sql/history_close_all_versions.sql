WITH latest AS (
    SELECT * FROM license_snapshots QUALIFY load_ts = max(load_ts) OVER ()
), missing AS (
    WITH license_snapshots AS (FROM license_snapshots QUALIFY load_ts < max(load_ts) OVER ())
    SELECT *, (SELECT max(load_ts) FROM latest) AS load_ts
    FROM ($license_history) ANTI JOIN latest USING (lic_id)
)
SELECT * FROM ($license_history) SEMI JOIN latest USING (lic_id)
UNION ALL
SELECT lic_id, id, lic_type, effective_from, load_ts - INTERVAL 1 SECOND, is_deleted FROM missing
UNION ALL
SELECT lic_id, id, lic_type, load_ts, TIMESTAMP '2999-12-31', 1 FROM missing
