SELECT entry_id, reading_id, unit,
    (epoch_us(trip_time) - epoch_us(local_time)) / 1e6 AS seconds_before,
    CASE WHEN isfinite(mwsel) THEN mwsel END AS mwsel
FROM {timed_trips} JOIN load_readings USING (unit)
WHERE local_time BETWEEN trip_time - INTERVAL 10 MINUTES AND trip_time
