-- uses: funds_versus_minimum
SELECT *, (was_value - now_value)::DECIMAL(24, 6) AS shortfall
FROM funds_versus_minimum
WHERE round(now_value, 2) < round(was_value, 2)
