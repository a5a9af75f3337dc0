SELECT *,
    avg(mwsel) OVER history AS running_avg,
    stddev_samp(mwsel) OVER history * sign(max(mwsel) OVER history - min(mwsel) OVER history)
        AS running_std,
    CASE WHEN running_std = 0 THEN 0 ELSE (mwsel - rolling5_avg) / running_std END AS zscore
FROM {graded_readings}
WINDOW history AS (PARTITION BY series ORDER BY place)
UNION ALL BY NAME
SELECT * REPLACE (CASE WHEN isfinite(mwsel) THEN mwsel END AS mwsel), 0 AS zscore_norm
FROM load_readings
WHERE unit IS NULL OR run_number IS NULL
