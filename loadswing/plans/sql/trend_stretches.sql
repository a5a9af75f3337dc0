SELECT unit, run_number,
    row_number() OVER (PARTITION BY unit, run_number ORDER BY min(place)) AS stretch_no,
    zscore_norm, count(*) AS readings, min(local_time) AS start_time, max(local_time) AS end_time,
    arg_max(mwsel, place) - arg_min(mwsel, place) AS net_change_mw
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY series, zscore_norm ORDER BY place) AS island
    FROM {graded_readings}
)
GROUP BY unit, run_number, zscore_norm, island
