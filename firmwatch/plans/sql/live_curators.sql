-- uses: curator_history
SELECT * FROM curator_history WHERE is_deleted = 0
