-- uses: license_history, history_close_all_versions
-- A repair gives back the history that the snapshots would have given.
SELECT mended.*,
       max(broken.effective_to) FILTER (broken.effective_from = mended.effective_from)
           AS old_effective_to,
       count(*) - 1 AS dropped_rows
FROM license_history mended
JOIN history_close_all_versions broken ON broken.lic_id = mended.lic_id
 AND broken.effective_from BETWEEN mended.effective_from AND mended.effective_to
GROUP BY ALL
