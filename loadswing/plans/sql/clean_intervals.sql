-- Every clean reading with the one before it in its run.
SELECT *,
    row_number() OVER in_run AS place,
    lag(local_time) OVER in_run AS previous_time,
    lag(mwsel) OVER in_run AS previous_mw,
    epoch_us(local_time) - epoch_us(previous_time) AS micros
FROM {clean_readings}
WINDOW in_run AS (PARTITION BY unit, run_number ORDER BY local_time)
