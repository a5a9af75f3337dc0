WITH frames AS (
    SELECT *, dense_rank() OVER (ORDER BY unit, run_number) AS series, local_time AS place,
        avg(mwsel) OVER frame AS rolling5_avg,
        min(mwsel) OVER frame AS rolling5_min,
        max(mwsel) OVER frame AS rolling5_max,
        stddev_samp(mwsel) OVER frame * sign(rolling5_max - rolling5_min) AS rolling5_std,
        0.1e0 AS rise_z, -0.05e0 AS fall_z, 20 AS min_peak
    FROM {clean_readings}
    WINDOW frame AS (
        PARTITION BY unit, run_number ORDER BY local_time RANGE INTERVAL 5 MINUTES PRECEDING
    )
), grades AS (SELECT unit, run_number, cycle_type FROM {graded_frames})
SELECT * EXCLUDE (readings) FROM {counted_grades}
