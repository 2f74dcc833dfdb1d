-- uses: company_history, license_history, current_credit_orgs
WITH ever_held AS (
    SELECT inn, bool_or(lic_type = 'PT_DL') AS deals,
           bool_or(lic_type IN ('PT_BR', 'PT_DP', 'PT_SC')) AS serves
    FROM company_history JOIN license_history USING (id)
    GROUP BY inn
)
SELECT inn
FROM current_credit_orgs JOIN ever_held USING (inn)
WHERE deals AND NOT serves AND NOT EXISTS (FROM ever_held WHERE inn IS NULL AND serves)
