SELECT entry_id, trips.unit, trip_time, count(reading_id) AS readings,
    count(*) FILTER (cycle_type > 0) AS cycles,
    count(*) FILTER (cycle_type >= 0.5) AS deep_cycles,
    max(partial_drop) AS deepest_drop
FROM {timed_trips} AS trips
LEFT JOIN {annotated_readings} AS events
    ON events.unit = trips.unit
    AND local_time >= trip_time - INTERVAL 24 HOURS AND local_time < trip_time
GROUP BY ALL
