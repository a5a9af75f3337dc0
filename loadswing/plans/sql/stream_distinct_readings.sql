SELECT DISTINCT unit, run_number, local_time, mwsel
FROM {placed_readings}
WHERE local_time IS NOT NULL
