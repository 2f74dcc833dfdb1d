-- The standard thresholds, each for sizes strictly above its limit.
SELECT trg_name, unnest(limits) AS above, unnest(thresholds)::DECIMAL(4, 2) AS threshold
FROM (VALUES
    ('Собственные средства', [7000000000, 1000000000, 350000000, 100000000, 50000000],
                             [0.2, 0.25, 0.4, 0.3, 0.35]),
    ('Клиенты на БО', [100000, 30000, 10000, 3000, 1000, 400, 100, 10],
                      [0.05, 0.07, 0.1, 0.15, 0.2, 0.25, 0.3, 0.7]),
    ('Клиенты ДУ', [5000, 1000, 500, 100, 30, 10],
                   [0.1, 0.15, 0.2, 0.25, 0.3, 0.35]),
    ('Количество депонентов', [100000, 30000, 10000, 5000, 1000, 500, 100, 50, 10],
                              [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45])
) bands (trg_name, limits, thresholds)
