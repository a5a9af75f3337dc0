WITH cycles AS (
    SELECT unit, run_number, any_value(max_group) AS peak,
        cycle_group < max(cycle_group) OVER (PARTITION BY unit, run_number) AS closed,
        (peak - arg_max(min_mwsel, place)) / peak AS fall,
        arg_max(mwsel, place) FILTER (min_mwsel IS NOT NULL) AS trough_load
    FROM {graded_readings}
    GROUP BY unit, run_number, cycle_group
), grades AS (
    SELECT unit, run_number,
        CASE
            WHEN NOT closed OR peak <= 20 OR fall IS NULL THEN NULL
            WHEN fall = 1 AND trough_load = 0 THEN 1
            ELSE coalesce([share FOR share IN [0.75e0, 0.5e0, 0.1e0] IF fall > share][1], 0)
        END AS cycle_type
    FROM cycles
)
SELECT * EXCLUDE (readings) FROM {counted_grades}
