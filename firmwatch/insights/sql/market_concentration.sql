-- uses: client_indicator
WITH counts AS (
    SELECT trg_name, date_trunc('month', dates)::DATE AS month, inn,
           last(value ORDER BY dates, value) AS clients
    FROM client_indicator
    GROUP BY ALL
), shares AS (
    SELECT *, clients / sum(clients) OVER (PARTITION BY trg_name, month) AS share
    FROM counts
    WHERE clients > 0
)
SELECT trg_name, month, count(*) AS firms, sum(clients) AS total_clients,
       sum(share * share) AS hhi, list_sum(max(share, 5)) AS top5_share
FROM shares
GROUP BY ALL
