WITH load_readings AS {exported_readings}
SELECT file_id, line_no, local_time, unit, run_number, mwsel,
    running_avg, running_std, rolling5_avg, rolling5_std, rolling5_min, rolling5_max,
    zscore, zscore5, zscore_norm, next_state, max_mwsel, min_mwsel,
    cycle_group, max_group, partial_drop, cycle_type
FROM {annotated_readings}
