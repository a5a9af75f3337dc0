SELECT reading_id, unit, run_number, local_time, mwsel, min_mwsel
FROM {annotated_readings}
