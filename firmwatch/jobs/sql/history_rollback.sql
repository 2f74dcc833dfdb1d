WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY load_ts) AS from_first,
           dense_rank() OVER (ORDER BY load_ts DESC) AS from_last
    FROM license_snapshots
), license_snapshots AS (SELECT * FROM numbered WHERE from_first = 1 OR from_last > 2)
SELECT * FROM ($license_history)
