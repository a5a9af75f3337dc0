SELECT reading_id, unit, run_number, local_time, mwsel, max_mwsel
FROM {annotated_readings}
