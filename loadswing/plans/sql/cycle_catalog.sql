SELECT unit, run_number, cycle_group, count(*) AS readings,
    min(local_time) AS start_time, max(local_time) AS end_time,
    any_value(max_group) AS peak_mw, min(mwsel) AS lowest_mw, count(min_mwsel) AS troughs,
    cycle_group < max(cycle_group) OVER (PARTITION BY unit, run_number) AS closed,
    arg_max_null(partial_drop, place) AS partial_drop, arg_max_null(cycle_type, place) AS cycle_type
FROM {graded_readings}
GROUP BY unit, run_number, cycle_group
