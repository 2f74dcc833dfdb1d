-- uses: live_companies, supervised_licenses, forms_in_force, dealer_only_credit_orgs
WITH form_lines AS (SELECT * FROM required_funds)
SELECT DISTINCT dates, inn, name, value
FROM ($tested_form_lines)
WHERE registered AND licensed AND in_force AND included
