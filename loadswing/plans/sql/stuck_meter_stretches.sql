SELECT unit, run_number, min(local_time) AS start_time, max(local_time) AS end_time,
    count(*) AS readings, mwsel
FROM (
    SELECT *,
        place - row_number() OVER (PARTITION BY unit, run_number, mwsel ORDER BY place) AS island
    FROM {clean_intervals}
)
WHERE mwsel <> 0
GROUP BY unit, run_number, mwsel, island
HAVING readings >= 10
