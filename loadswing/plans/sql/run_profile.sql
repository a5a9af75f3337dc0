SELECT *
FROM (
    SELECT unit, run_number, count(*) AS readings,
        min(local_time) AS start_time, max(local_time) AS end_time, max(mwsel) AS highest_mw,
        coalesce(sum(micros / 3600e6) FILTER (micros <= 600e6), 0) AS covered_hours,
        coalesce(sum(micros / 3600e6 * (mwsel + previous_mw) / 2) FILTER (micros <= 600e6), 0)
            AS energy_mwh,
        coalesce(sum(abs(mwsel - previous_mw)) FILTER (micros <= 600e6), 0) AS movement_mw
    FROM {clean_intervals}
    GROUP BY ALL
)
JOIN (
    SELECT unit, run_number, count(*) FILTER (cycle_type > 0) AS cycles
    FROM {graded_readings} GROUP BY ALL
) USING (unit, run_number)
