SELECT unit,
    CASE
        WHEN NOT closed THEN 'still_open'
        WHEN peak_mw <= 20 THEN 'low_peak'
        WHEN troughs = 0 THEN 'no_trough'
        WHEN cycle_type IS NULL THEN 'slow_recovery'
        ELSE 'graded'
    END AS outcome,
    count(*) AS cycles,
    count(*) FILTER (lowest_mw < peak_mw / 2) AS deep_cycles
FROM {cycle_catalog}
WHERE peak_mw IS NOT NULL
GROUP BY ALL
