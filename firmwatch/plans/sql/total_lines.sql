-- uses: line_history
SELECT * FROM line_history WHERE is_deleted = 0 AND line_name = 'Размер собственных средств'
