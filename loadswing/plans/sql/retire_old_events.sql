WITH aged AS (
    SELECT *, unit IS NOT NULL AND run_number IS NOT NULL AS in_run,
        received_at < TIMESTAMP '2025-03-17' AS is_old,
        max(received_at) OVER (PARTITION BY unit, run_number) < TIMESTAMP '2025-03-17' AS all_old,
        row_number() OVER (
            PARTITION BY unit, run_number ORDER BY local_time NULLS LAST, reading_id
        ) AS place
    FROM {detect_cycles}
)
SELECT reading_id, unit, run_number, local_time, mwsel, cycle_group, partial_drop, cycle_type,
    in_run AND all_old AS retired
FROM aged
WHERE CASE WHEN in_run THEN NOT all_old OR place = 1 OR cycle_type IS NOT NULL ELSE NOT is_old END
