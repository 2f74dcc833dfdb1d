-- uses: indicator_thresholds
SELECT t.*, kind, unit,
       format('ТР_{}_{}_{}_{}', coalesce(inn::VARCHAR, ''), year(dates), month(dates), suffix)
           AS trg_num,
       if(kind = 'minimum' OR trg_wasvalue = 0, fixed_range,
          replace('(-p;p)', 'p', rtrim(trim(threshold::VARCHAR, '0'), '.'))) AS diapazon,
       CASE WHEN kind = 'minimum' THEN trg_nowvalue < trg_wasvalue
            WHEN trg_wasvalue <> 0 THEN abs(otn_ch) >= threshold
            ELSE kind = 'funds' OR abs(abs_ch) >= threshold END::INT AS trig
FROM indicator_thresholds t
JOIN (VALUES ('РСС ниже норматива', 'minimum', 'МРСС', '-', '-'),
             ('Собственные средства', 'funds', 'РСС', 'Руб.', '0'),
             ('Клиенты на БО', 'clients', 'КБО', 'ед.', '(-10;10)'),
             ('Клиенты ДУ', 'clients', 'КДУ', 'ед.', '(-10;10)'),
             ('Количество депонентов', 'clients', 'КД', 'ед.', '(-10;10)'))
     indicators (trg_name, kind, suffix, unit, fixed_range) USING (trg_name)
