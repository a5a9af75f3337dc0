SELECT reading_id, unit, run_number, local_time, mwsel, cycle_group
FROM {annotated_readings}
