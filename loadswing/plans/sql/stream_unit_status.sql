SELECT unit, run_number, local_time, mwsel, zscore_norm,
    CASE WHEN isfinite(rated_mw) AND rated_mw > 0 THEN mwsel / rated_mw END AS load_share
FROM {graded_readings} LEFT JOIN plant_units USING (unit)
WHERE local_time IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY unit ORDER BY local_time DESC, reading_id DESC)
