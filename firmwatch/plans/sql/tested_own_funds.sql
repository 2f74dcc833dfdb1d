-- uses: live_companies, supervised_licenses, forms_in_force, dealer_only_credit_orgs, total_lines
WITH form_lines AS (SELECT * FROM own_funds)
SELECT *, EXISTS (FROM total_lines t
                  WHERE t.line_id = tested.line_id
                    AND tested.dates BETWEEN t.effective_from AND t.effective_to) AS is_total
FROM ($tested_form_lines) tested
