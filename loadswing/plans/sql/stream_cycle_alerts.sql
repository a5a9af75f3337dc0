WITH signal AS (SELECT * FROM {placed_readings} WHERE local_time IS NOT NULL)
SELECT reading_id, unit, run_number, local_time, max_group, min_mwsel, partial_drop, cycle_type
FROM {graded_signal}
WHERE cycle_type >= 0.5
