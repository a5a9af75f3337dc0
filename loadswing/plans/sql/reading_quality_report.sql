SELECT r.unit, count(p.unit) > 0 AS registered, count(*) AS readings,
    count(*) - count(run_number) AS missing_run,
    count(*) - count(local_time) AS missing_time,
    count(*) - count(*) FILTER (isfinite(mwsel)) AS missing_load,
    count(*) FILTER (isfinite(mwsel) AND mwsel < 0) AS negative_load,
    count(*) FILTER (isfinite(mwsel) AND rated_mw > 0 AND mwsel > 1.25 * rated_mw) AS over_rating,
    count(*) FILTER (
        delivery > 1 AND r.unit IS NOT NULL AND run_number IS NOT NULL AND local_time IS NOT NULL
    ) AS repeats,
    count(*) FILTER (received_at > local_time + INTERVAL 1 HOUR) AS late_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY unit, run_number, local_time) AS delivery
    FROM load_readings
) AS r
LEFT JOIN plant_units AS p ON p.unit = r.unit
GROUP BY r.unit
