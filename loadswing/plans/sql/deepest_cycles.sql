SELECT unit,
    row_number() OVER (
        PARTITION BY unit ORDER BY partial_drop DESC, max_group DESC, reading_id
    )::INT AS depth_rank,
    run_number, reading_id, local_time, max_group, min_mwsel, partial_drop, cycle_type
FROM {graded_readings}
WHERE partial_drop IS NOT NULL
QUALIFY depth_rank <= 5
