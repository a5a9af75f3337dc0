SELECT unit, run_number, local_time, reading_id, mwsel, count(*) OVER reading AS deliveries
FROM load_readings
WHERE unit IS NOT NULL AND run_number IS NOT NULL AND local_time IS NOT NULL AND isfinite(mwsel)
WINDOW reading AS (PARTITION BY unit, run_number, local_time)
QUALIFY reading_id = max(reading_id) OVER reading
