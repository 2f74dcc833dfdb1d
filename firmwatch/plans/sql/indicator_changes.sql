-- uses: own_funds_prior_month, funds_versus_minimum, client_prior_month
WITH comparisons AS (
    SELECT *, 'Собственные средства' AS trg_name FROM own_funds_prior_month
    UNION ALL BY NAME
    SELECT *, 'РСС ниже норматива' AS trg_name FROM funds_versus_minimum
    UNION ALL BY NAME
    SELECT * FROM client_prior_month
)
SELECT * FROM ($changes_of_comparisons)
