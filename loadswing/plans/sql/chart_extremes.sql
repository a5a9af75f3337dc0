SELECT reading_id, unit, run_number, time_bucket(INTERVAL 15 MINUTES, local_time) AS bucket_start,
    local_time, mwsel
FROM {clean_readings}
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY unit, run_number, bucket_start ORDER BY local_time),
    row_number() OVER (PARTITION BY unit, run_number, bucket_start ORDER BY local_time DESC),
    row_number() OVER (PARTITION BY unit, run_number, bucket_start ORDER BY mwsel, local_time),
    row_number() OVER (PARTITION BY unit, run_number, bucket_start ORDER BY mwsel DESC, local_time)
)
