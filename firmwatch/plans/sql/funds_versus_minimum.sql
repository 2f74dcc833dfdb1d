-- uses: required_funds_indicator, own_funds_indicator
SELECT DISTINCT dates, inn, required.name,
       coalesce(required.value, 0) AS was_value, coalesce(own.value, 0) AS now_value
FROM required_funds_indicator required
LEFT JOIN own_funds_indicator own USING (inn, dates)
WHERE dates > TIMESTAMP '2021-12-31'
