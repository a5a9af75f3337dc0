WITH grades AS (SELECT unit, run_number, cycle_type FROM {graded_readings})
SELECT * FROM {counted_grades}
