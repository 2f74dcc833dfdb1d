SELECT date_trunc('month', dates)::DATE AS month, count(*) AS row_count, sum(value) AS value_sum,
       count(DISTINCT load_ts) AS loads, max(load_ts) AS last_load_ts
FROM own_funds
GROUP BY ALL
