SELECT *,
    sum(full_cycles + partial_cycles) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT
        AS cycles_7d,
    sum(full_cycles + partial_cycles) OVER by_day::BIGINT AS cycles_to_date
FROM (
    SELECT unit, local_time::DATE AS event_day,
        count(*) FILTER (place = 1) AS starts,
        count(*) FILTER (cycle_type = 1) AS full_cycles,
        count(*) FILTER (cycle_type > 0 AND cycle_type < 1) AS partial_cycles
    FROM {graded_readings}
    WHERE local_time IS NOT NULL
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY unit ORDER BY event_day)
