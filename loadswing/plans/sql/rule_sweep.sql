WITH ruled AS (
    SELECT * REPLACE ([series, rule_id] AS series)
    FROM (
        SELECT *, unnest((SELECT list(cycle_rules) FROM cycle_rules), recursive := true)
        FROM {placed_readings}
    )
    WHERE frame_rows >= 2
), grades AS (SELECT rule_id, unit, run_number, cycle_type FROM {graded_by_rule})
SELECT * EXCLUDE (readings) FROM {counted_grades}
