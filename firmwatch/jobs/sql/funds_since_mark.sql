SELECT *, load_ts > min(load_ts) OVER () AS is_new
FROM own_funds
WHERE load_ts IN (SELECT DISTINCT load_ts FROM own_funds ORDER BY load_ts DESC LIMIT 2)
