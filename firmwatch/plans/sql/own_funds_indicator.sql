-- uses: tested_own_funds
SELECT DISTINCT dates, inn, name, value
FROM tested_own_funds
WHERE registered AND licensed AND in_force AND is_total AND included
