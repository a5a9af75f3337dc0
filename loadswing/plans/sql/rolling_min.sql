SELECT reading_id, unit, run_number, local_time, mwsel, rolling5_min
FROM {annotated_readings}
