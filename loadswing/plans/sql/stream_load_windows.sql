SELECT unit, window_start, count(*) AS readings, avg(mwsel) AS avg_mw,
    stddev_samp(mwsel) AS std_mw, min(mwsel) AS min_mw, max(mwsel) AS max_mw
FROM (
    SELECT unit, mwsel,
        time_bucket(INTERVAL 5 MINUTES, local_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM load_readings
    WHERE unit IS NOT NULL AND local_time IS NOT NULL AND isfinite(mwsel)
)
GROUP BY ALL
