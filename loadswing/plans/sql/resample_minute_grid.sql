SELECT unit, run_number, local_time AS grid_time, mwsel, false AS interpolated
FROM {clean_readings}
WHERE local_time = date_trunc('minute', local_time)
UNION ALL
SELECT unit, run_number, grid_time,
    previous_mw + (mwsel - previous_mw) * (epoch_us(grid_time) - epoch_us(previous_time)) / micros,
    true
FROM (
    SELECT *, date_trunc('minute', previous_time) + to_minutes(unnest(range(1, 11))) AS grid_time
    FROM {clean_intervals}
    WHERE micros <= 600e6
)
WHERE grid_time < local_time
