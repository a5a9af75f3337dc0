SELECT reading_id, unit, run_number, local_time, mwsel, rolling5_std
FROM {annotated_readings}
