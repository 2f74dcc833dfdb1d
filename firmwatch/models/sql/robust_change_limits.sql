-- uses: judged_changes
WITH RECURSIVE clipped AS (
    SELECT trg_name, threshold, count(*) AS observations, 0 AS rounds, list(otn_ch::DOUBLE) AS kept
    FROM judged_changes
    WHERE trg_wasvalue <> 0 AND kind <> 'minimum'
    GROUP BY trg_name, threshold
    UNION ALL
    SELECT trg_name, threshold, observations, rounds + 1,
           [change FOR change IN kept IF abs(change - mean) <= 3 * deviation] AS ordinary
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM clipped)
    WHERE deviation > 0 AND greatest(list_max(kept) - mean, mean - list_min(kept)) > 3 * deviation
)
SELECT trg_name, threshold, observations, len(kept) AS kept, rounds,
       list_avg(kept) - 3 * list_stddev_samp(kept) AS lower_limit,
       list_avg(kept) + 3 * list_stddev_samp(kept) AS upper_limit
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY trg_name, threshold)
