-- uses: license_history
SELECT *, lic_type <> 'PT_DL' AS serves_clients
FROM license_history
WHERE is_deleted = 0 AND lic_type IN ('PT_BR', 'PT_DP', 'PT_SC', 'PT_DL')
