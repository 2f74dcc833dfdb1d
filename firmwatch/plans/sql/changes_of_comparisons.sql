SELECT DISTINCT dates, inn, name, trg_name,
       round(was_value, 2)::DECIMAL(24, 2) AS trg_wasvalue,
       round(now_value, 2)::DECIMAL(24, 2) AS trg_nowvalue,
       round(now_value - was_value, 2)::DECIMAL(24, 2) AS abs_ch,
       otn_ch, greatest(was_value, now_value) AS maximum
FROM ($exact_ratio)
