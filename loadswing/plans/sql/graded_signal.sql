-- Grades a table `signal` (series, place, mwsel) by the standard rules.
WITH ruled AS (
    SELECT *, 6 AS frame_rows, 0.1e0 AS rise_z, -0.05e0 AS fall_z, 20 AS min_peak FROM signal
)
SELECT * FROM {graded_by_rule}
