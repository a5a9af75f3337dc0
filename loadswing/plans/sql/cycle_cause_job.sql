WITH trips AS {timed_trips}, drops AS (
    SELECT event.reading_id, event.unit, event.run_number, event.cycle_type,
        max_group - min_mwsel AS fall_mw, start_time, end_time, source_reading_id, other_units
    FROM {graded_readings} AS event
    JOIN {cycle_catalog} USING (unit, run_number, cycle_group)
    JOIN {turning_points} USING (reading_id)
    LEFT JOIN {coincident_drops} USING (reading_id)
    WHERE event.cycle_type >= 0.1
), with_orders AS (
    SELECT *, (
        SELECT coalesce(-sum(step_kw), 0) / 1000
        FROM (SELECT DISTINCT * FROM load_steps) AS step
        WHERE step.unit = drops.unit AND step.run_number = drops.run_number
            AND step_kw < 0 AND local_time BETWEEN start_time AND end_time
    ) AS ordered_mw
    FROM drops
)
SELECT reading_id, unit, run_number, cycle_type, fall_mw, ordered_mw,
    CASE
        WHEN 'sensor' = (
            SELECT arg_max(verdict, review_id) FROM dip_reviews
            WHERE dip_reviews.reading_id = source_reading_id AND verdict IN ('real', 'sensor')
        ) THEN 'meter'
        WHEN EXISTS (
            FROM trips WHERE trips.unit = fall.unit AND trip_time BETWEEN start_time AND end_time
        ) THEN 'trip'
        WHEN ordered_mw >= fall_mw / 2 - 1e-9 THEN 'ordered'
        WHEN other_units > 0 THEN 'site'
        ELSE 'unexplained'
    END AS cause
FROM with_orders AS fall
