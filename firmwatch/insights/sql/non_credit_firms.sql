SELECT DISTINCT load_ts, id, inn
FROM company_snapshots f
WHERE id IS NOT NULL
  AND NOT EXISTS (FROM credit_org_snapshots k
                  WHERE k.load_ts = f.load_ts AND (k.inn = f.inn) IS NOT false)
