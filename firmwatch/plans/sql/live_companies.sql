-- uses: company_history
SELECT * FROM company_history WHERE is_deleted = 0
