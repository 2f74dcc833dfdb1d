-- uses: reported_month_ends, current_credit_orgs, live_companies, supervised_licenses
-- uses: dealer_only_credit_orgs
WITH judged AS (
    SELECT k.inn, moment::DATE AS month_end,
           coalesce((SELECT NOT bool_or(serves_clients)
                     FROM live_companies f JOIN supervised_licenses l USING (id)
                     WHERE f.inn = k.inn AND moment BETWEEN f.effective_from AND f.effective_to
                       AND moment BETWEEN l.effective_from AND l.effective_to),
                    false) AS dealer_only_then,
           k.inn IN (FROM dealer_only_credit_orgs) AS excluded
    FROM (SELECT inn, unnest((SELECT list(moment) FROM reported_month_ends)) AS moment
          FROM current_credit_orgs) k
)
SELECT * FROM judged WHERE dealer_only_then <> excluded
