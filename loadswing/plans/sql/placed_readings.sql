-- The readings that belong to a run, with their place in it.
SELECT * REPLACE (CASE WHEN isfinite(mwsel) THEN mwsel END AS mwsel),
    dense_rank() OVER (ORDER BY unit, run_number) AS series,
    row_number() OVER (PARTITION BY unit, run_number ORDER BY local_time NULLS LAST, reading_id)
        AS place
FROM load_readings
WHERE unit IS NOT NULL AND run_number IS NOT NULL
