WITH loaded AS (
    SELECT *,
        local_time > lag(local_time) OVER (PARTITION BY unit ORDER BY local_time)
            + INTERVAL 30 MINUTES AS opens
    FROM load_readings
    WHERE unit IS NOT NULL AND local_time IS NOT NULL AND isfinite(mwsel) AND mwsel > 0
)
SELECT unit, min(local_time) AS start_time, max(local_time) AS end_time,
    count(*) AS readings, max(mwsel) AS highest_mw
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY unit ORDER BY local_time) AS session_no
    FROM loaded
)
GROUP BY unit, session_no
