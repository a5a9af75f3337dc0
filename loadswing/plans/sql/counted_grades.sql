-- Counts a table `grades` by all its columns but cycle_type.
SELECT * EXCLUDE (cycle_type),
    1 + count(*) FILTER (cycle_type = 1) AS qty_full_cycles,
    count(*) FILTER (cycle_type = 0.75e0) AS qty_partial_cycles_75,
    count(*) FILTER (cycle_type = 0.5e0) AS qty_partial_cycles_50,
    count(*) FILTER (cycle_type = 0.1e0) AS qty_partial_cycles_10,
    count(*) FILTER (cycle_type = 0) AS qty_partial_cycles_0,
    count(*) AS readings
FROM grades
GROUP BY ALL
