SELECT reading_id, unit, run_number, local_time, mwsel, max_group
FROM {annotated_readings}
