SELECT unit, run_number,
    count(*) FILTER (cycle_type = 1) AS qty_full_cycles,
    count(*) FILTER (cycle_type = 0.75e0) AS qty_partial_75,
    count(*) FILTER (cycle_type = 0.5e0) AS qty_partial_50,
    count(*) FILTER (cycle_type = 0.1e0) AS qty_partial_10
FROM {graded_readings}
GROUP BY ALL
