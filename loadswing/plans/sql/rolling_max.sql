SELECT reading_id, unit, run_number, local_time, mwsel, rolling5_max
FROM {annotated_readings}
