-- uses: own_funds_indicator, trigger_flags, threshold_bands
WITH comparisons AS (
    SELECT n.inn, n.dates, w.dates AS prior_dates, w.value AS was_value,
           coalesce(n.value, 0) AS now_value
    FROM own_funds_indicator n JOIN own_funds_indicator w USING (inn)
    WHERE n.dates > TIMESTAMP '2021-12-31' AND w.value > 0
      AND abs(epoch(n.dates) - epoch(w.dates) - 90.5 * 86400) < 2.5 * 86400
), judged AS (
    SELECT *, coalesce((SELECT arg_max(threshold, above) FROM threshold_bands
                        WHERE trg_name = 'Собственные средства'
                          AND above < greatest(was_value, now_value)),
                       0.4)::DECIMAL(4, 2) AS threshold
    FROM ($exact_ratio)
)
SELECT DISTINCT *
FROM judged j
WHERE otn_ch <= -threshold
  AND NOT EXISTS (FROM trigger_flags t
                  WHERE t.trg_name = 'Собственные средства' AND t.trig = 1 AND t.inn = j.inn
                    AND t.dates > j.prior_dates AND t.dates <= j.dates)
