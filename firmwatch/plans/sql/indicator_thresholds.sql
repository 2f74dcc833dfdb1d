-- uses: indicator_changes, threshold_bands
SELECT c.*,
       coalesce((SELECT arg_max(threshold, above) FROM threshold_bands b
                 WHERE b.trg_name = c.trg_name AND b.above < c.maximum),
                CASE c.trg_name WHEN 'РСС ниже норматива' THEN 0
                                WHEN 'Собственные средства' THEN 0.4
                                ELSE if(c.otn_ch < 0, 1, 3) END)::DECIMAL(4, 2) AS threshold
FROM indicator_changes c
