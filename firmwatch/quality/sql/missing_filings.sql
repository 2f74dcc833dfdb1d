-- uses: reported_month_ends, live_companies, supervised_licenses, dealer_only_credit_orgs
-- uses: forms_in_force
WITH filed AS (SELECT id, dates FROM own_funds SEMI JOIN forms_in_force USING (form_id))
SELECT f.id, moment::DATE AS due_date, f.inn, f.name,
       (SELECT max(dates)::DATE FROM filed
        WHERE filed.id = f.id AND dates < date_trunc('month', moment)) AS last_filed
FROM live_companies f
JOIN reported_month_ends ON moment BETWEEN f.effective_from AND f.effective_to
WHERE EXISTS (FROM supervised_licenses l
              WHERE l.id = f.id AND moment BETWEEN l.effective_from AND l.effective_to)
  AND NOT EXISTS (FROM dealer_only_credit_orgs d WHERE d.inn = f.inn)
  AND NOT EXISTS (FROM filed WHERE filed.id = f.id AND last_day(dates) = moment)
