-- Each row of form_lines with its firm and the outcome of every test of the funds indicators.
SELECT o.*, f.inn, f.name, f.id IS NOT NULL AS registered,
       EXISTS (FROM supervised_licenses l
               WHERE l.id = o.id
                 AND o.dates BETWEEN l.effective_from AND l.effective_to) AS licensed,
       EXISTS (FROM forms_in_force v WHERE v.form_id = o.form_id) AS in_force,
       coalesce(f.inn NOT IN (SELECT inn FROM dealer_only_credit_orgs), false) AS included
FROM (SELECT * REPLACE (date_trunc('second', dates) AS dates) FROM form_lines) o
LEFT JOIN live_companies f ON f.id = o.id AND o.dates BETWEEN f.effective_from AND f.effective_to
