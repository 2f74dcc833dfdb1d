WITH filings AS (
    SELECT id, min(dates) AS dated, min(load_ts) AS arrived
    FROM own_funds
    WHERE id IS NOT NULL AND form_id IS NOT NULL AND dates IS NOT NULL
    GROUP BY id, form_id
), delays AS (
    SELECT id, (SELECT count(*) FROM (SELECT DISTINCT load_ts FROM own_funds)
                WHERE load_ts > dated AND load_ts < arrived) AS delay
    FROM filings
)
SELECT id, count(*) AS filings, count(*) FILTER (delay > 0) AS late_filings,
       sum(delay)::BIGINT AS total_delay, max(delay) AS max_delay
FROM delays
GROUP BY id
