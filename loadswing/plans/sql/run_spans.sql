SELECT unit, run_number, min(local_time) AS start_time, max(local_time) AS end_time
FROM load_readings
WHERE unit IS NOT NULL AND run_number IS NOT NULL AND local_time IS NOT NULL
GROUP BY ALL
