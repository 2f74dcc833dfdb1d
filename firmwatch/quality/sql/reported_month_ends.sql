SELECT last_day(first_day)::TIMESTAMP AS moment
FROM (SELECT max(load_ts) AS latest,
             unnest(range(TIMESTAMP '2022-01-01', max(load_ts), INTERVAL 1 MONTH)) AS first_day
      FROM company_snapshots)
WHERE moment < latest
