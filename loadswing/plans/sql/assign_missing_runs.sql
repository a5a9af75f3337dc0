SELECT lost.reading_id, lost.unit, lost.local_time, near.run_number AS assigned_run,
    (epoch_us(near.local_time) - epoch_us(lost.local_time)) / 1e6 AS offset_seconds
FROM (
    FROM load_readings WHERE run_number IS NULL AND unit IS NOT NULL AND local_time IS NOT NULL
) AS lost
LEFT JOIN (FROM load_readings WHERE run_number IS NOT NULL) AS near
    ON near.unit = lost.unit AND abs(epoch_us(near.local_time) - epoch_us(lost.local_time)) <= 600e6
QUALIFY 1 = row_number() OVER (
    PARTITION BY lost.reading_id ORDER BY abs(offset_seconds), near.local_time, near.run_number
)
