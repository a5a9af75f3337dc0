SELECT unit, run_number, start_time, start_type,
    min(epoch_us(local_time) - epoch_us(start_time)) FILTER (mwsel >= rated_mw / 2) / 60e6
        AS minutes_to_half_load
FROM {start_types}
JOIN plant_units USING (unit)
LEFT JOIN {clean_readings} USING (unit, run_number)
WHERE isfinite(rated_mw) AND rated_mw > 0
GROUP BY unit, run_number, start_time, start_type
