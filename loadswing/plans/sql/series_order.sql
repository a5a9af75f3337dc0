SELECT reading_id, unit, run_number, local_time,
    row_number() OVER (ORDER BY unit, run_number, local_time, reading_id) AS table_position,
    CASE WHEN unit IS NOT NULL AND run_number IS NOT NULL
        THEN row_number() OVER (PARTITION BY unit, run_number ORDER BY local_time, reading_id)
    END AS run_position
FROM load_readings
