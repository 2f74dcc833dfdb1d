-- uses: license_history
WITH RECURSIVE transfers AS (
    SELECT lag(id) OVER (PARTITION BY lic_id ORDER BY effective_from) AS giver, id AS receiver,
           effective_from
    FROM license_history
    WHERE is_deleted = 0
    QUALIFY giver <> receiver
), successors AS (
    SELECT giver AS id, first(receiver ORDER BY effective_from DESC, receiver) AS successor_id
    FROM transfers
    GROUP BY giver
), ended AS (
    SELECT id, successor_id AS final_id, 1 AS hops
    FROM successors
    WHERE successor_id NOT IN (SELECT id FROM successors)
    UNION ALL
    SELECT s.id, final_id, hops + 1 FROM ended JOIN successors s ON s.successor_id = ended.id
)
SELECT * FROM successors LEFT JOIN ended USING (id)
