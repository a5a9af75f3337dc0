WITH breaches AS (
    SELECT *, abs(mwsel - previous_mw) / (micros / 60e6) AS rate,
        CASE WHEN mwsel > previous_mw THEN 'up' ELSE 'down' END AS direction,
        place - row_number() OVER (PARTITION BY unit, run_number, direction ORDER BY place)
            AS island
    FROM {clean_intervals} JOIN plant_units USING (unit)
    WHERE isfinite(ramp_limit) AND ramp_limit > 0 AND rate > ramp_limit + 1e-6
)
SELECT unit, run_number, min(previous_time) AS start_time, max(local_time) AS end_time, direction,
    count(*) AS intervals, arg_max(mwsel, place) - arg_min(previous_mw, place) AS change_mw,
    max(rate) AS highest_rate
FROM breaches
GROUP BY unit, run_number, direction, island
